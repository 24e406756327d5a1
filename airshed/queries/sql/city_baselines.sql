SELECT city_key,
       IF(city_key = 'ncr', 'NCR',
          array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(city_key, ' ')], ' ')) AS city,
       floor((20 * sum(aqi::DECIMAL(18, 6)) + count(*))::DOUBLE / (2 * count(*))) / 10 AS average_aqi,
       floor((20 * sum(pm25::DECIMAL(18, 6)) + count(*))::DOUBLE / (2 * count(*))) / 10 AS average_pm25,
       floor((20 * sum(pm10::DECIMAL(18, 6)) + count(*))::DOUBLE / (2 * count(*))) / 10 AS average_pm10,
       min(aqi) AS min_aqi, max(aqi) AS max_aqi, count(*) AS record_count,
       coalesce(floor((20 * sum(temperature::DECIMAL(18, 6)) + count(temperature))::DOUBLE
                      / (2 * count(temperature))) / 10, 0) AS average_temperature,
       coalesce(floor((20 * sum(humidity::DECIMAL(18, 6)) + count(humidity))::DOUBLE
                      / (2 * count(humidity))) / 10, 0) AS average_humidity
FROM clean_history
GROUP BY city_key
