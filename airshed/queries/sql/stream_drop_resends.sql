SELECT reading_id, city_key, observed_at, received_at, aqi
FROM keyed_readings
QUALIFY observed_at IS NULL OR reading_id = min(reading_id) OVER (PARTITION BY city_key, observed_at)
