WITH compared AS (
    SELECT o.*, b.average_aqi, b.average_pm25, b.average_pm10,
           IF(b.average_aqi = 0, 0, (current_aqi - b.average_aqi) / b.average_aqi * 100) AS d,
           printf('%.1f', round(abs(d), 1)) AS p
    FROM observations o LEFT JOIN city_baselines b ON b.city_key = lower(trim(o.city, E' \t\n\x0B\f\r'))
    WHERE observation_id NOT IN (SELECT observation_id FROM rejected_observations)
)
SELECT observation_id, city,
       IF(d IS NULL, NULL, current_aqi) AS current_aqi, average_aqi AS baseline_aqi,
       floor(d * 10 + 0.5) / 10 AS aqi_deviation_percent,
       IF(d IS NULL, NULL, current_pm25) AS current_pm25, average_pm25 AS baseline_pm25,
       IF(d IS NULL, NULL, current_pm10) AS current_pm10, average_pm10 AS baseline_pm10,
       CASE WHEN d IS NULL THEN 'UNKNOWN' WHEN abs(d) > 50 THEN 'HIGH_RISK' WHEN abs(d) > 20 THEN 'ELEVATED'
            ELSE 'NORMAL' END AS risk_level,
       CASE WHEN d IS NULL THEN 'No baseline data available for ' || city
            WHEN d > 50 THEN format('ALERT: AQI is {}% above baseline for {}. High pollution risk!', p, city)
            WHEN d > 20 THEN format('AQI is {}% above baseline for {}. Monitor the situation.', p, city)
            WHEN d >= -20 THEN format('Environmental conditions are normal for {}.', city)
            WHEN d >= -50 THEN format('AQI is {}% below baseline for {}. Conditions improving.', p, city)
            ELSE 'NOTE: AQI is significantly below baseline. Unusual conditions detected.' END AS alert_message
FROM compared
