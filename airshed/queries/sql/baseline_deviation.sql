SELECT reading_id, city_key, aqi, average_aqi AS baseline_aqi,
       IF(average_aqi > 0, printf('%.1f', (aqi - average_aqi) / average_aqi * 100)::DOUBLE + 0, 0)
           AS aqi_deviation_percent
FROM prepared_readings LEFT JOIN city_baselines USING (city_key)
