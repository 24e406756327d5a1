WITH keyed AS (
    SELECT *, coalesce(lower(trim(city, E' \t\n\x0B\f\r')), '') AS city_key,
           row_number() OVER (PARTITION BY city_key, observed_at ORDER BY reading_id) AS copy_number
    FROM readings
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_date, city_key, count(*) AS reading_count,
       count(*) FILTER (len([v FOR v IN [aqi, pm25, pm10, temperature, humidity, pressure, wind_speed]
                             IF isfinite(v)]) < 7) AS incomplete_count,
       count(*) FILTER (aqi < 0 OR aqi > 500 OR humidity < 0 OR humidity > 100
                        OR isfinite(temperature) AND (temperature < -40 OR temperature > 55)
                        OR isfinite(pm25) AND isfinite(pm10) AND pm10 > 0 AND pm25 > pm10 * 1.1) AS implausible_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(observed_at) > 300e6) AS late_count,
       count(*) - count(observed_at) AS untimed_count,
       count(observed_at) FILTER (copy_number > 1 AND city_key != '') AS resent_count
FROM keyed
GROUP BY ALL
