WITH windows AS (
    SELECT reading_id, city_key, aqi,
           list(aqi::BIGINT) OVER (PARTITION BY city_key ORDER BY reading_id ROWS 9 PRECEDING) AS w
    FROM prepared_readings
)
SELECT reading_id, city_key, aqi,
       IF(len(w) >= 3, printf('%.1f', list_sum(w) / len(w))::DOUBLE + 0, NULL) AS rolling_aqi_average,
       coalesce(rolling_aqi_average > 0 AND aqi > rolling_aqi_average * 1.3, false) AS anomaly,
       IF(rolling_aqi_average > 0, (aqi - rolling_aqi_average) / rolling_aqi_average * 100, 0) AS rolling_delta_pct,
       CASE WHEN len(w) < 10 THEN 'STABLE'
            WHEN list_sum(w[6:]) / 5 > list_sum(w[:5]) / 5 + 5 THEN 'RISING'
            WHEN list_sum(w[6:]) / 5 < list_sum(w[:5]) / 5 - 5 THEN 'FALLING'
            ELSE 'STABLE' END AS aqi_trend,
       IF(w[-10] > 0, printf('%.1f', (aqi - w[-10]) / w[-10] * 100)::DOUBLE + 0, NULL) AS aqi_time_change_pct,
       aqi - w[-5] AS momentum
FROM windows
