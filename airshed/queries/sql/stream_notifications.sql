SELECT e.city_key, count(*) AS stored_rows, min(event_time) AS first_recorded_at, max(event_time) AS last_recorded_at,
       max(reading_id) AS latest_reading_id, arg_max(aqi, reading_id) AS aqi,
       arg_max(health_score, reading_id) AS health_score, arg_max(risk_level, reading_id) AS risk_level,
       count(alert_type) AS alert_count, arg_max(alert_type, reading_id) AS last_alert_type,
       count(*) + count(alert_type) AS feed_count
FROM scored_readings e LEFT JOIN alert_decisions USING (reading_id)
GROUP BY e.city_key
