SELECT count(*) AS city_count,
       printf('%.1f', coalesce(sum(aqi) / count(*), 0))::DOUBLE AS avg_aqi,
       printf('%.1f', coalesce(sum(health_score) / count(*), 0))::DOUBLE AS avg_health_score,
       printf('%.1f', coalesce(sum(pm25::DECIMAL(18, 6))::DOUBLE / count(pm25), 0))::DOUBLE AS avg_pm25,
       count(*) FILTER (anomaly) AS anomalous_count,
       count(*) FILTER (aqi > 150) AS high_risk_count,
       count(*) FILTER (aqi_trend = 'RISING') AS rising_count,
       count(*) FILTER (aqi_trend = 'FALLING') AS falling_count,
       first(city ORDER BY health_score, city_key) AS worst_city, min(health_score)::INT AS worst_score,
       last(city ORDER BY health_score, city_key) AS best_city, max(health_score)::INT AS best_score,
       printf('%.1f', coalesce(stddev_pop(aqi), 0))::DOUBLE AS aqi_spread,
       CASE WHEN rising_count * 5 > city_count * 3 THEN 'MOSTLY_RISING'
            WHEN falling_count * 5 > city_count * 3 THEN 'MOSTLY_FALLING' ELSE 'MIXED' END AS trend_consensus,
       anomalous_count >= 2 OR high_risk_count >= 3 AS regional_event,
       (SELECT count(*) FROM co_moving_pairs) AS pair_count
FROM latest_scored
