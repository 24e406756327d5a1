WITH spans AS (
    SELECT city_key, record_date, risk_level, epoch_us(event_time) AS since,
           least(epoch_us(lead(event_time) OVER (PARTITION BY city_key ORDER BY event_time, reading_id)),
                 since + 10800000000) AS until,
           epoch_us(record_date + 1) AS midnight
    FROM keyed_readings JOIN health_scores USING (reading_id)
    WHERE aqi IS NOT NULL
), pieces AS (
    SELECT city_key, record_date, risk_level, least(until, midnight) - since AS micros FROM spans
    UNION ALL
    SELECT city_key, record_date + 1, risk_level, until - midnight FROM spans
)
SELECT city_key, record_date, risk_level, sum(micros) / 1e6 AS seconds_held FROM pieces WHERE micros > 0 GROUP BY ALL
