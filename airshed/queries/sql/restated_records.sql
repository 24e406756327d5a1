-- with clean_history as combined_history
SELECT reading_id, m.city_key, baseline_aqi, aqi_deviation_percent, alert_message, alert_type, message
FROM write_metrics_history m LEFT JOIN write_alert_history USING (reading_id)
