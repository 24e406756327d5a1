-- Without the sentences.
WITH described AS (
    SELECT *, (aqi - rolling_aqi_average) / IF(rolling_aqi_average = 0, 1, rolling_aqi_average) * 100 AS recent,
           (SELECT city_key FROM city_rankings WHERE city_rank = 1) AS worst
    FROM latest_per_city
), findings (city_key, place, kind, change_pct, subject) AS (
    SELECT city_key, 1, 'BASELINE', aqi_deviation_percent, NULL FROM described WHERE baseline_aqi IS NOT NULL
    UNION ALL SELECT city_key, 2, 'RECENT_TREND', recent, NULL FROM described WHERE abs(recent) > 2
    UNION ALL SELECT city_key, 3, 'DRIVER', NULL, primary_driver FROM described
    UNION ALL SELECT city_key, 4, 'VALIDATION', NULL,
                     IF(validation_status IN ('MATCH', 'MINOR_DEVIATION'), validation_status, 'MAJOR_DEVIATION')
              FROM described WHERE validation_status != 'UNAVAILABLE'
    UNION ALL SELECT city_key, 5, 'TIME_CHANGE', aqi_time_change_pct, NULL
              FROM described WHERE abs(aqi_time_change_pct) > 10
    UNION ALL SELECT city_key, 6, 'WORST_CITY', NULL, worst FROM described WHERE worst != city_key
)
SELECT city_key, row_number() OVER (PARTITION BY city_key ORDER BY place)::INT AS list_position,
       kind, change_pct, subject
FROM findings
QUALIFY list_position <= 5
