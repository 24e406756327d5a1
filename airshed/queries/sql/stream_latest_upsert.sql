SELECT city_key, reading_id, city, received_at, observed_at, aqi, pm25, pm10, health_score, risk_level, primary_driver,
       count(*) OVER (PARTITION BY city_key) AS reading_count
FROM scored_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY city_key)
