WITH numbered AS (
    SELECT *, alert_type = 'RECOVERY' AS resolves,
           sum(resolves::INT) OVER (PARTITION BY city_key ORDER BY reading_id DESC) AS incident
    FROM alert_decisions JOIN prepared_readings USING (reading_id, city_key, received_at)
)
SELECT min(reading_id) AS first_reading_id, city_key, first(received_at ORDER BY reading_id) AS opened_at,
       max(received_at) FILTER (resolves) AS resolved_at,
       (epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6 AS duration_seconds,
       count(*) FILTER (NOT resolves) AS alert_count, count(*) FILTER (alert_type = 'ESCALATION') AS escalation_count,
       max(aqi) FILTER (NOT resolves) AS peak_aqi
FROM numbered
GROUP BY city_key, incident
HAVING alert_count > 0
