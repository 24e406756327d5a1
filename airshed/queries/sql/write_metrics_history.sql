SELECT reading_id, city_key, coalesce(observed_at, received_at) AS recorded_at,
       (recorded_at AT TIME ZONE 'UTC')::DATE AS record_date,
       * EXCLUDE (reading_id, city_key, city, received_at, observed_at)
FROM enrich_readings
