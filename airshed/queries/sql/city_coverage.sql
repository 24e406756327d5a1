SELECT city_key, row_number() OVER (ORDER BY city_key) AS list_position, city_id IS NOT NULL AS is_registered,
       coalesce(record_count, 0) AS history_count, coalesce(n, 0) AS reading_count, last_received_at
FROM city_registry
FULL JOIN city_baselines USING (city_key)
FULL JOIN (SELECT city_key, count(*) AS n, max(received_at) AS last_received_at FROM keyed_readings GROUP BY city_key)
    USING (city_key)
