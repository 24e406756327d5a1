-- Daily history, keyed, with the first thing that is wrong with each row.
SELECT * REPLACE (IF(isfinite(temperature), temperature, NULL) AS temperature,
                  IF(isfinite(humidity), humidity, NULL) AS humidity),
       trim(regexp_replace(lower(split_part(city, ',', 1)), '[[:space:]]+', ' ', 'g')) AS city_key,
       CASE WHEN coalesce(city_key, '') = '' OR lower(trim(city, E' \t\n\x0B\f\r')) = 'na' THEN 'NO_CITY'
            WHEN obs_date IS NULL THEN 'NO_DATE'
            WHEN (isfinite(aqi) AND aqi >= 0) IS NOT TRUE THEN 'BAD_AQI'
            WHEN (isfinite(pm25) AND pm25 >= 0) IS NOT TRUE THEN 'BAD_PM25'
            WHEN (isfinite(pm10) AND pm10 >= 0) IS NOT TRUE THEN 'BAD_PM10'
            ELSE 'ACCEPTED' END AS outcome
FROM city_days
