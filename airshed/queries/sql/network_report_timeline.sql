WITH hours AS (
    SELECT DISTINCT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start FROM keyed_readings
), snapshots AS (
    SELECT hour_start, max(reading_id) AS reading_id
    FROM hours JOIN keyed_readings ON received_at < hour_start + INTERVAL 1 HOUR
    GROUP BY hour_start, city_key
)
SELECT hour_start, count(*) AS city_count, avg(aqi) AS avg_aqi, stddev_pop(aqi) AS aqi_spread,
       count(*) FILTER (anomaly) AS anomalous_count, count(*) FILTER (aqi > 150) AS high_risk_count,
       anomalous_count >= 2 OR high_risk_count >= 3 AS regional_event,
       CASE WHEN count(*) FILTER (aqi_trend = 'RISING') * 5 > city_count * 3 THEN 'MOSTLY_RISING'
            WHEN count(*) FILTER (aqi_trend = 'FALLING') * 5 > city_count * 3 THEN 'MOSTLY_FALLING'
            ELSE 'MIXED' END AS trend_consensus
FROM snapshots JOIN rolling_aqi_signals USING (reading_id)
GROUP BY hour_start
HAVING count(*) >= 3
