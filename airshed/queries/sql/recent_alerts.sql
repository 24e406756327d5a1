WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY reading_id DESC)::INT AS overall,
           row_number() OVER (PARTITION BY city_key ORDER BY reading_id DESC)::INT AS in_city
    FROM write_alert_history
)
SELECT reading_id, city_key, IF(overall <= 100, overall, NULL) AS network_position,
       IF(in_city <= 20, in_city, NULL) AS city_position, recorded_at, alert_type, alert_state, risk_level, aqi, message
FROM numbered
WHERE overall <= 100 OR in_city <= 20
