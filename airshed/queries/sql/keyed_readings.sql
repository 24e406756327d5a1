-- The readings that name a city, with their values as sent.
SELECT *, lower(trim(city, E' \t\n\x0B\f\r')) AS city_key,
       coalesce(observed_at, received_at) AS event_time,
       (event_time AT TIME ZONE 'UTC')::DATE AS record_date
FROM live_feed
WHERE city_key != ''
