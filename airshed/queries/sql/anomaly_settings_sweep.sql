WITH windows AS (
    SELECT city_key, aqi, list(aqi) OVER (PARTITION BY city_key ORDER BY reading_id ROWS 19 PRECEDING) AS longest
    FROM prepared_readings
), means AS (
    SELECT *, longest[greatest(1, len(longest) - window_size + 1):] AS w,
           IF(len(w) >= 3, printf('%.1f', list_sum(w) / len(w))::DOUBLE, 0) AS mean
    FROM (SELECT *, unnest([5, 10, 20]) AS window_size FROM windows)
)
SELECT city_key, window_size, multiplier_pct, count(*) FILTER (mean > 0) AS tested_count,
       count(*) FILTER (mean > 0 AND aqi > mean * (multiplier_pct / 100)) AS anomaly_count
FROM (SELECT *, unnest([120, 130, 150]) AS multiplier_pct FROM means)
GROUP BY ALL
