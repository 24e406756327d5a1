SELECT poll_id, city, fetched_at AS observed_at, latitude, longitude, temperature, humidity, pressure, wind_speed,
       cloud_percentage, weather_description, aqi, pm25, pm10, no2, o3, so2, co, 'openweather' AS source_name,
       '2.5' AS api_version, open_aq_pm25, open_aq_pm10, validation_status, data_confidence_score
FROM merge_observations JOIN attach_secondary USING (poll_id) JOIN source_validation USING (poll_id)
