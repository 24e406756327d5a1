SELECT city_key, city, aqi, anomaly AS is_anomalous, aqi > 150 AS is_high_risk
FROM latest_scored
WHERE anomaly OR aqi > 150
