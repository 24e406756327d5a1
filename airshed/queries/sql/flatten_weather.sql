WITH polls AS (SELECT DISTINCT poll_id, city, fetched_at, TRY_CAST(body AS JSON) AS j FROM weather_polls)
SELECT poll_id, city, fetched_at,
       IF((j ->> '$.coord') IS NULL, 0, TRY_CAST(j ->> '$.coord.lat' AS DOUBLE)) AS latitude,
       IF((j ->> '$.coord') IS NULL, 0, TRY_CAST(j ->> '$.coord.lon' AS DOUBLE)) AS longitude,
       TRY_CAST(j ->> '$.main.temp' AS DOUBLE) AS temperature,
       TRY_CAST(j ->> '$.main.humidity' AS INT) AS humidity,
       TRY_CAST(j ->> '$.main.pressure' AS INT) AS pressure,
       TRY_CAST(j ->> '$.wind.speed' AS DOUBLE) AS wind_speed,
       TRY_CAST(j ->> '$.clouds.all' AS INT) AS cloud_percentage,
       IF(json_array_length(j, '$.weather') > 0, j ->> '$.weather[0].description', 'unknown') AS weather_description
FROM polls
WHERE json_type(j) = 'OBJECT'
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(j, ['$.main.humidity', '$.main.pressure', '$.clouds.all']))
  AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                   json_type(j, ['$.coord.lat', '$.coord.lon', '$.main.temp', '$.wind.speed']))
