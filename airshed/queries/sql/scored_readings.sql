-- Prepared readings with their rolling signals and health.
SELECT * FROM prepared_readings JOIN rolling_aqi_signals USING (reading_id, city_key, aqi)
JOIN health_scores USING (reading_id)
