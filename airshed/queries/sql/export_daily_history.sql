WITH counted AS (
    SELECT lower(trim(regexp_replace(split_part(city_key, ',', 1), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')) AS city,
           record_date AS obs_date, aqi, pm25, pm10, temperature, humidity
    FROM write_metrics_history
    WHERE record_date < (SELECT (max(received_at) AT TIME ZONE 'UTC')::DATE FROM readings)
      AND aqi > 0 AND pm25 >= 0 AND pm10 >= 0
)
SELECT city, obs_date,
       floor((20 * sum(aqi::DECIMAL(18, 6)) + count(*))::DOUBLE / (2 * count(*))) / 10 AS aqi,
       floor((20 * sum(pm25::DECIMAL(18, 6)) + count(*))::DOUBLE / (2 * count(*))) / 10 AS pm25,
       floor((20 * sum(pm10::DECIMAL(18, 6)) + count(*))::DOUBLE / (2 * count(*))) / 10 AS pm10,
       floor((20 * sum(temperature::DECIMAL(18, 6)) + count(temperature))::DOUBLE / (2 * count(temperature))) / 10
           AS temperature,
       floor((20 * sum(humidity::DECIMAL(18, 6)) + count(humidity))::DOUBLE / (2 * count(humidity))) / 10 AS humidity
FROM counted WHERE city NOT IN ('', 'na')
GROUP BY city, obs_date
