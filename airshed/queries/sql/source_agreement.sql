SELECT city_key, pollutant, count(*) AS pair_count, avg(a) AS mean_primary, avg(b) AS mean_secondary,
       avg(abs(b - a)) AS mean_abs_error, sqrt(avg((b - a) * (b - a))) AS root_mean_square_error,
       avg(abs(a - b) / a * 100) AS mean_deviation_pct
FROM (SELECT city_key, unnest(['pm25', 'pm10']) AS pollutant, unnest([pm25, pm10]) AS a,
             unnest([open_aq_pm25, open_aq_pm10]) AS b
      FROM keyed_readings)
WHERE isfinite(a) AND isfinite(b) AND a > 0
GROUP BY ALL
