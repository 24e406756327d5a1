SELECT reading_id, city_key, city, received_at, observed_at, latitude, longitude, aqi, pm25, pm10, temperature,
       humidity, pressure, wind_speed, cloud_percentage, weather_description, baseline_aqi, aqi_deviation_percent,
       rolling_aqi_average, aqi_trend, anomaly, health_score, risk_level, primary_driver, alert_message,
       recommendation, open_aq_pm25, open_aq_pm10, validation_status, data_confidence_score, aqi_time_change_pct
FROM scored_readings
JOIN baseline_deviation USING (reading_id, city_key, aqi)
JOIN alert_messages USING (reading_id)
JOIN recommendations USING (reading_id)
