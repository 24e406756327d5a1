SELECT city_key, * EXCLUDE (city_key) FROM enrich_readings
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY city_key)
