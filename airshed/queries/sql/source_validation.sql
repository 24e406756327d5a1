SELECT poll_id,
       list_avg([IF(pm25 > 0, abs(pm25 - open_aq_pm25) / pm25 * 100, NULL),
                 IF(pm10 > 0, abs(pm10 - open_aq_pm10) / pm10 * 100, NULL)]) AS source_deviation_pct,
       CASE WHEN source_deviation_pct > 40 THEN 'MAJOR_DEVIATION' WHEN source_deviation_pct > 15 THEN 'MINOR_DEVIATION'
            WHEN source_deviation_pct >= 0 THEN 'MATCH' ELSE 'UNAVAILABLE' END AS validation_status,
       IF(source_deviation_pct IS NULL, c.signal_confidence,
          floor(greatest(0.4, 1 - source_deviation_pct / 150) * 100 + 0.5) / 100) AS data_confidence_score
FROM merge_observations JOIN attach_secondary USING (poll_id) JOIN signal_confidence c USING (poll_id)
