SELECT reading_id, row_number() OVER (ORDER BY recorded_at DESC, reading_id DESC) AS list_position, city_key,
       recorded_at, alert_type, alert_state, risk_level, aqi, message
FROM write_alert_history
WHERE aqi > 150
