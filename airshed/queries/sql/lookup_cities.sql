SELECT request_id, endpoint, city IS NOT NULL AS found, city, aqi::DOUBLE AS aqi, pm25, pm10
FROM api_requests LEFT JOIN latest_scored ON city_key = lower(city_text)
WHERE endpoint = 'latest'
UNION ALL
SELECT request_id, endpoint, city IS NOT NULL, city, average_aqi, average_pm25, average_pm10
FROM api_requests LEFT JOIN city_baselines ON city_key = lower(trim(city_text, E' \t\n\x0B\f\r'))
WHERE endpoint = 'baseline'
