WITH winners AS (
    SELECT * FROM clean_exports
    QUALIFY row_number() OVER (PARTITION BY city_key, obs_date ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT *, 'KEPT' AS change_type, NULL::BIGINT AS file_id FROM clean_history ANTI JOIN winners USING (city_key, obs_date)
UNION ALL
SELECT city_key, obs_date, aqi, pm25, pm10, temperature, humidity,
       IF(EXISTS (SELECT 1 FROM clean_history h WHERE h.city_key = w.city_key AND h.obs_date = w.obs_date),
          'UPDATED', 'INSERTED'),
       file_id
FROM winners w
