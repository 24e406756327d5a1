SELECT city_key, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, count(*) AS reading_count,
       avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, count(*) FILTER (aqi > 150) AS high_risk_count
FROM keyed_readings
WHERE received_at <= event_time + INTERVAL 2 HOURS
GROUP BY ALL
