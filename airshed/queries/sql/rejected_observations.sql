SELECT observation_id, city,
       CASE WHEN coalesce(trim(city, E' \t\n\x0B\f\r'), '') = '' THEN 'NO_CITY'
            WHEN isfinite(current_aqi) IS NOT TRUE THEN 'BAD_AQI'
            WHEN isfinite(current_pm25) IS NOT TRUE THEN 'BAD_PM25'
            WHEN isfinite(current_pm10) IS NOT TRUE THEN 'BAD_PM10' END AS reason
FROM observations
WHERE reason IS NOT NULL
