WITH pieces AS (
    SELECT request_id, generate_subscripts(string_split(city_text, ','), 1) AS place,
           lower(trim(unnest(string_split(city_text, ',')), E' \t\n\x0B\f\r')) AS city_key
    FROM api_requests
    WHERE endpoint = 'compare'
), listed AS (
    SELECT request_id, city_key, min(place) AS place FROM pieces WHERE city_key != '' GROUP BY request_id, city_key
), cells AS (
    SELECT request_id, city_key, place,
           unnest(['AQI', 'Health', 'PM2.5', 'Humidity', 'Wind']) AS metric,
           unnest([1, 2, 3, 4, 5]) AS metric_position,
           unnest([aqi / 500, health_score / 100, pm25 / 300, humidity / 100, wind_speed / 20]) AS share
    FROM listed LEFT JOIN latest_scored USING (city_key)
), axes AS (
    SELECT request_id, metric, metric_position, list(city_key ORDER BY place) AS cities,
           list(least(100, coalesce(share, 0) * 100) ORDER BY place) AS scaled
    FROM cells
    GROUP BY ALL
    HAVING count(*) BETWEEN 2 AND 6
)
SELECT request_id, metric, metric_position,
       cities[1] AS city_1, scaled[1] AS scaled_1, cities[2] AS city_2, scaled[2] AS scaled_2,
       cities[3] AS city_3, scaled[3] AS scaled_3, cities[4] AS city_4, scaled[4] AS scaled_4,
       cities[5] AS city_5, scaled[5] AS scaled_5, cities[6] AS city_6, scaled[6] AS scaled_6
FROM axes
