-- The valid export records, keyed.
SELECT trim(regexp_replace(lower(split_part(city, ',', 1)), '[[:space:]]+', ' ', 'g')) AS city_key, * EXCLUDE (city)
FROM load_history_csv
WHERE city_key != '' AND obs_date IS NOT NULL AND aqi >= 0 AND pm25 >= 0 AND pm10 >= 0
