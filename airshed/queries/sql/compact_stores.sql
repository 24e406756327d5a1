SELECT store_name, reading_id, city_key, recorded_at, aqi, health_score, risk_level, message
FROM (SELECT 'metrics' AS store_name, *, alert_message AS message FROM write_metrics_history
      UNION ALL BY NAME
      SELECT 'alerts' AS store_name, * FROM write_alert_history
      UNION ALL BY NAME
      SELECT 'latest' AS store_name, *, coalesce(observed_at, received_at) AS recorded_at, alert_message AS message
      FROM latest_per_city)
WHERE store_name = 'latest' OR recorded_at >= (SELECT max(received_at) FROM readings) - INTERVAL 168 HOURS
