WITH phrased AS (
    SELECT s.*, IF(baseline_aqi > 0, (s.aqi - baseline_aqi) / baseline_aqi * 100, 0) AS d,
           printf('AQI is %.1f%% %s baseline', abs(d), IF(d < 0, 'below', 'above')) AS against_baseline,
           printf(' and %.1f%% %s recent trend', abs(rolling_delta_pct), IF(rolling_delta_pct < 0, 'below', 'above'))
               AS against_trend
    FROM scored_readings s JOIN baseline_deviation USING (reading_id)
)
SELECT reading_id, concat_ws(' ',
    IF(risk_level = 'NORMAL', format('Conditions normal for {}. {}.', city, against_baseline),
       concat(against_baseline, IF(abs(rolling_delta_pct) > 0.1, against_trend, ''),
              IF(anomaly, '; anomaly detected', ''), '.')),
    'Primary driver: ' || nullif(primary_driver, 'AQI') || '.',
    CASE validation_status
        WHEN 'MATCH' THEN 'OpenAQ confirms strong agreement.'
        WHEN 'MINOR_DEVIATION' THEN 'OpenAQ shows minor deviation from live readings.'
        WHEN 'MAJOR_DEVIATION' THEN 'OpenAQ shows major deviation; confidence reduced.' END) AS alert_message
FROM phrased
