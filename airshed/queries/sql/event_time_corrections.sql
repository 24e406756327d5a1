WITH windows AS (
    SELECT reading_id, list(aqi) OVER (PARTITION BY city_key ORDER BY event_time, reading_id ROWS 9 PRECEDING) AS w
    FROM prepared_readings
)
SELECT reading_id, city_key,
       rolling_aqi_average AS old_average,
       IF(len(w) >= 3, printf('%.1f', list_sum(w) / len(w))::DOUBLE + 0, NULL) AS new_average,
       aqi_trend AS old_trend,
       CASE WHEN len(w) < 10 THEN 'STABLE'
            WHEN list_sum(w[6:]) / 5 > list_sum(w[:5]) / 5 + 5 THEN 'RISING'
            WHEN list_sum(w[6:]) / 5 < list_sum(w[:5]) / 5 - 5 THEN 'FALLING'
            ELSE 'STABLE' END AS new_trend,
       anomaly AS old_anomaly,
       coalesce(new_average > 0 AND aqi > new_average * 1.3, false) AS new_anomaly
FROM rolling_aqi_signals JOIN windows USING (reading_id)
WHERE old_average IS DISTINCT FROM new_average OR old_trend != new_trend OR old_anomaly != new_anomaly
