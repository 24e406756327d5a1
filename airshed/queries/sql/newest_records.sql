SELECT store_name, reading_id, city_key,
       row_number() OVER (PARTITION BY store_name, city_key ORDER BY recorded_at DESC, reading_id DESC)
           AS city_position,
       recorded_at, aqi, health_score, risk_level
FROM (SELECT 'metrics' AS store_name, * FROM write_metrics_history
      UNION ALL BY NAME
      SELECT 'alerts' AS store_name, * FROM write_alert_history)
