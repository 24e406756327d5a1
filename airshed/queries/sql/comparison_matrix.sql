WITH pieces AS (
    SELECT request_id, generate_subscripts(string_split(city_text, ','), 1) AS place,
           lower(trim(unnest(string_split(city_text, ',')), E' \t\n\x0B\f\r')) AS city_key
    FROM api_requests
    WHERE endpoint = 'compare'
), listed AS (
    SELECT request_id, city_key, min(place) AS place FROM pieces WHERE city_key != '' GROUP BY request_id, city_key
    QUALIFY count(*) OVER (PARTITION BY request_id) BETWEEN 2 AND 6
), cells AS (
    SELECT request_id, city_key, place,
           unnest(['aqi', 'health_score', 'pm25', 'pm10', 'temperature', 'humidity', 'wind_speed',
                   'data_confidence_score']) AS metric,
           unnest([aqi, health_score, pm25, pm10, temperature, humidity, wind_speed, data_confidence_score])
               AS metric_value,
           unnest(['low', 'high', 'low', 'low', '', '', '', 'high']) AS good_end,
           unnest([500, 100, 300, NULL, NULL, 100, 20, NULL]) AS cap
    FROM listed LEFT JOIN latest_scored USING (city_key)
), sorted AS (
    SELECT *, count(metric_value) OVER rivals AS n, row_number() OVER (rivals ORDER BY metric_value, place) AS nth
    FROM cells
    WINDOW rivals AS (PARTITION BY request_id, metric)
)
SELECT request_id, city_key, metric, metric_value,
       n >= 2 AND nth = CASE good_end WHEN 'low' THEN 1 WHEN 'high' THEN n ELSE 0 END AS is_best,
       n >= 2 AND nth = CASE good_end WHEN 'low' THEN n WHEN 'high' THEN 1 ELSE 0 END AS is_worst,
       IF(cap IS NULL, NULL, least(100, coalesce(metric_value, 0) / cap * 100)) AS scaled_value
FROM sorted
