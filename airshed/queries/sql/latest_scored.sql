-- Each city's last scored reading.
SELECT * FROM scored_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY city_key)
