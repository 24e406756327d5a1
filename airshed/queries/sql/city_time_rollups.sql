WITH periods AS (
    SELECT *, unnest(['HOUR', 'DAY']) AS grain,
           unnest([to_timestamp(floor(epoch(event_time) / s) * s) FOR s IN [3600, 86400]]) AS period_start
    FROM scored_readings
)
SELECT grain, period_start, coalesce(city_key, '') AS city_key, count(*) AS reading_count, avg(aqi) AS avg_aqi,
       min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(pm25) FILTER (pm25 >= 0) AS avg_pm25,
       avg(health_score) AS avg_health_score, count(*) FILTER (anomaly) AS anomaly_count
FROM periods
GROUP BY grain, period_start, ROLLUP (periods.city_key)
