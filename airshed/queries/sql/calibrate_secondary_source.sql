WITH fitted AS (
    SELECT city_key, pm25 AS y, open_aq_pm25 AS x,
           regr_slope(y, x) OVER city AS slope, regr_intercept(y, x) OVER city AS intercept
    FROM prepared_readings
    WHERE pm25 > 0 AND open_aq_pm25 > 0
    WINDOW city AS (PARTITION BY city_key)
)
SELECT city_key, count(*) AS pair_count, slope, intercept, sqrt(avg((y - x) ^ 2)) AS rmse_before,
       sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse_after
FROM fitted
GROUP BY city_key, slope, intercept
HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
