SELECT reading_id, city_key, row_number() OVER (PARTITION BY city_key ORDER BY reading_id)::INT AS city_position,
       observed_at, aqi, pm25, pm10, temperature, humidity, health_score, risk_level
FROM (SELECT * FROM scored_readings QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY reading_id DESC) <= 50)
