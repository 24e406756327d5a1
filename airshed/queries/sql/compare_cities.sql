WITH listed AS (
    SELECT request_id, generate_subscripts(string_split(city_text, ','), 1)::INT AS list_position,
           lower(trim(unnest(string_split(city_text, ',')), E' \t\n\x0B\f\r')) AS city_key
    FROM api_requests ANTI JOIN rejected_comparisons USING (request_id)
    WHERE endpoint = 'compare'
)
SELECT request_id, list_position, city, aqi, pm25, pm10, temperature, humidity, wind_speed, health_score, risk_level,
       aqi_trend, aqi_deviation_percent, data_confidence_score, validation_status, recommendation, primary_driver,
       baseline_aqi, latitude, longitude,
       rank() OVER (PARTITION BY request_id ORDER BY health_score DESC, list_position) = 1 AS is_best,
       rank() OVER (PARTITION BY request_id ORDER BY health_score, list_position) = 1 AS is_worst
FROM listed JOIN latest_per_city USING (city_key)
