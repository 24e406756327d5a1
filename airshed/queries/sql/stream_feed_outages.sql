WITH gaps AS (
    SELECT city_key, received_at AS last_seen_at,
           lead(received_at) OVER (PARTITION BY city_key ORDER BY received_at) AS resumed_at,
           (SELECT max(received_at) FROM readings) AS present
    FROM keyed_readings
)
SELECT city_key, last_seen_at, resumed_at,
       (epoch_us(coalesce(resumed_at, present)) - epoch_us(last_seen_at)) / 1e6 AS silent_seconds
FROM gaps
WHERE silent_seconds > 3 * 3600
