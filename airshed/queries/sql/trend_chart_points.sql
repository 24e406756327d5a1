SELECT reading_id, city_key, event_time, aqi,
       row_number() OVER (period ORDER BY event_time, reading_id) = 1 AS is_first,
       row_number() OVER (period ORDER BY event_time DESC, reading_id DESC) = 1 AS is_last,
       row_number() OVER (period ORDER BY aqi, event_time, reading_id) = 1 AS is_low,
       row_number() OVER (period ORDER BY aqi DESC, event_time, reading_id) = 1 AS is_high
FROM keyed_readings
WHERE aqi IS NOT NULL
WINDOW period AS (PARTITION BY city_key, floor(epoch(event_time) / 21600))
QUALIFY is_first OR is_last OR is_low OR is_high
