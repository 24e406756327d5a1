WITH air AS (
    SELECT * FROM scored_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY city_key, received_at)
), visits AS (
    SELECT located_at, city_key FROM nearest_city JOIN viewer_positions USING (position_id)
)
SELECT (located_at AT TIME ZONE 'UTC')::DATE AS view_date, v.city_key, coalesce(a.risk_level, 'UNKNOWN') AS risk_level,
       count(*) AS position_count, avg(aqi) AS avg_aqi
FROM visits v ASOF LEFT JOIN air a ON a.city_key = v.city_key AND received_at <= located_at
GROUP BY ALL
