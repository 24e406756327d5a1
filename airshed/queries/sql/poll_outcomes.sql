WITH weather AS (
    SELECT DISTINCT *, IF(poll_id IN (SELECT poll_id FROM flatten_weather), 'OK', 'UNUSABLE') AS state
    FROM weather_polls
), pollution AS (
    SELECT DISTINCT *, IF(poll_id IN (SELECT poll_id FROM flatten_pollution), 'OK', 'UNUSABLE') AS state
    FROM pollution_polls
)
SELECT (coalesce(p.fetched_at, w.fetched_at) AT TIME ZONE 'UTC')::DATE AS poll_date,
       coalesce(lower(trim(IF(p.state IS NULL, w.city, p.city), E' \t\n\x0B\f\r')), '') AS city_key,
       coalesce(w.state, 'MISSING') AS weather_state, coalesce(p.state, 'MISSING') AS pollution_state,
       count(*) AS poll_count
FROM weather w FULL JOIN pollution p USING (poll_id)
GROUP BY ALL
