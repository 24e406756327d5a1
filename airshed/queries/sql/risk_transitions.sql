SELECT reading_id, city_key, risk_level,
       lag(risk_level, 1, 'NORMAL') OVER (PARTITION BY city_key ORDER BY reading_id) AS previous_risk,
       aqi < 120 AND previous_risk IN ('HIGH_RISK', 'SEVERE') AS recovered
FROM prepared_readings JOIN health_scores USING (reading_id)
