WITH polls AS (
    SELECT DISTINCT poll_id, city, fetched_at, json_extract(TRY_CAST(body AS JSON), '$.list[0]') AS j,
           coalesce(json_extract(j, '$.components'), '{}') AS c
    FROM pollution_polls
)
SELECT poll_id, city, fetched_at, TRY_CAST(j ->> '$.main.aqi' AS INT) AS aqi_level,
       IF(aqi_level BETWEEN 1 AND 5, [50, 100, 150, 250, 350][aqi_level], aqi_level * 0) AS aqi,
       TRY_CAST(c ->> 'pm2_5' AS DOUBLE) AS pm25, TRY_CAST(c ->> 'pm10' AS DOUBLE) AS pm10,
       TRY_CAST(c ->> 'no2' AS DOUBLE) AS no2, TRY_CAST(c ->> 'o3' AS DOUBLE) AS o3,
       TRY_CAST(c ->> 'so2' AS DOUBLE) AS so2, TRY_CAST(c ->> 'co' AS DOUBLE) AS co
FROM polls
WHERE json_type(j) = 'OBJECT'
  AND coalesce(json_type(j, '$.main.aqi'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(c, ['pm2_5', 'pm10', 'no2', 'o3', 'so2', 'co']))
