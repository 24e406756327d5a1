SELECT reading_id, city_key,
       row_number() OVER (PARTITION BY city_key ORDER BY recorded_at DESC, reading_id DESC) AS city_position,
       recorded_at, aqi, pm25, pm10, rolling_aqi_average, aqi_deviation_percent, health_score, risk_level
FROM write_metrics_history
WHERE (SELECT epoch_us(max(received_at)) FROM readings) - epoch_us(recorded_at) BETWEEN 0 AND 86400000000
