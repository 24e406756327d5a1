WITH series AS (
    SELECT city_key, list(aqi ORDER BY city_position) AS series_aqi FROM recent_series GROUP BY city_key
), raised AS (
    SELECT city_key, list(reading_id ORDER BY reading_id DESC)[:20] AS ids FROM alert_decisions GROUP BY city_key
), verdicts AS (
    SELECT city, count(*) AS n, count(*) FILTER (is_best) AS best, count(*) FILTER (is_worst) AS worst
    FROM compare_cities GROUP BY city
)
SELECT city_key, city, aqi, health_score, risk_level, aqi_trend, series_aqi, coalesce(ids, []) AS alert_reading_ids,
       city_key IN (SELECT city_key FROM spotlight_cities WHERE spotlight = 'TOP_RISK') AS is_top_risk,
       city_key IN (SELECT city_key FROM spotlight_cities WHERE spotlight = 'MOST_IMPROVED') AS is_most_improved,
       coalesce(n, 0) AS times_compared, coalesce(best, 0) AS times_best, coalesce(worst, 0) AS times_worst,
       city_count, average_health_score, high_risk_count, elevated_count
FROM latest_per_city JOIN series USING (city_key) LEFT JOIN raised USING (city_key) LEFT JOIN verdicts USING (city)
     CROSS JOIN dashboard_summary
