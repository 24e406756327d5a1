WITH checked AS (
    SELECT poll_id, list_count([aqi, pm25, pm10, temperature, humidity, pressure, wind_speed])::INT AS fields_present,
           list_filter([fields_present / 7,
                        CASE WHEN aqi BETWEEN 0 AND 500 THEN 1 WHEN aqi IS NOT NULL THEN 0.3 END,
                        CASE WHEN pm25 IS NOT NULL AND pm10 > 0 THEN IF(pm25 <= pm10 * 1.1, 1, 0.5) END,
                        CASE WHEN temperature BETWEEN -40 AND 55 THEN 1 WHEN temperature IS NOT NULL THEN 0.3 END,
                        CASE WHEN humidity BETWEEN 0 AND 100 THEN 1 WHEN humidity IS NOT NULL THEN 0.4 END],
                       lambda signal: signal IS NOT NULL) AS signals
    FROM merge_observations
)
SELECT poll_id, fields_present, len(signals)::INT AS signal_count,
       floor((0.45 + list_reduce(signals, lambda a, b: a + b) / len(signals) * 0.40) * 100 + 0.5) / 100
           AS signal_confidence
FROM checked
