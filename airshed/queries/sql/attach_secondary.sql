SELECT poll_id, fetch_id, open_aq_pm25, open_aq_pm10
FROM pollution_polls p LEFT JOIN flatten_secondary s
  ON round(TRY_CAST(p.latitude::TEXT AS DECIMAL(30, 18)), 2) = round(TRY_CAST(s.latitude::TEXT AS DECIMAL(30, 18)), 2)
 AND round(TRY_CAST(p.longitude::TEXT AS DECIMAL(30, 18)), 2) = round(TRY_CAST(s.longitude::TEXT AS DECIMAL(30, 18)), 2)
 AND epoch_us(p.fetched_at) - epoch_us(s.fetched_at) BETWEEN 0 AND 299999999
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY s.fetched_at DESC, fetch_id DESC) = 1
