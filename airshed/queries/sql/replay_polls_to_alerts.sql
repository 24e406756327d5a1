-- with live_feed as polled_feed
SELECT reading_id AS poll_id, city_key, recorded_at, alert_type, alert_state, a.aqi, risk_level, health_score,
       validation_status, message
FROM write_alert_history a JOIN live_feed USING (reading_id)
