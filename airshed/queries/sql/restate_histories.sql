SELECT reading_id, r.city_key, m.baseline_aqi AS old_baseline_aqi, r.baseline_aqi, r.aqi_deviation_percent,
       r.alert_message,
       CASE WHEN a.alert_type IS NULL AND r.alert_type IS NULL THEN 'NONE'
            WHEN a.alert_type IS NULL THEN 'ADDED'
            WHEN r.alert_type IS NULL THEN 'WITHDRAWN'
            ELSE 'KEPT' END AS alert_change,
       r.alert_type, r.message
FROM restated_records r JOIN write_metrics_history m USING (reading_id)
     LEFT JOIN write_alert_history a USING (reading_id)
WHERE r.baseline_aqi IS DISTINCT FROM m.baseline_aqi
