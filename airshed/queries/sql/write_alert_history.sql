SELECT reading_id, sha256(reading_id || '|' || city_key) AS alert_id, city_key,
       coalesce(observed_at, received_at) AS recorded_at, risk_level,
       IF(alert_type = 'RECOVERY',
          printf('Recovery: %s returned to normal conditions (AQI %d, score %.1f).', city, aqi, health_score),
          IF(alert_type = 'ESCALATION', 'Escalation: ', '') || alert_message) AS message,
       aqi, health_score, primary_driver, alert_type,
       CASE alert_type WHEN 'ESCALATION' THEN 'ESCALATED' WHEN 'RECOVERY' THEN 'RESOLVED' ELSE 'NEW' END AS alert_state
FROM alert_decisions JOIN enrich_readings USING (reading_id, city_key, received_at)
