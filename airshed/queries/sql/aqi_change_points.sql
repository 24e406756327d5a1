WITH changes AS (
    SELECT * FROM keyed_readings WHERE aqi != 0
    QUALIFY aqi IS DISTINCT FROM lag(aqi) OVER (PARTITION BY city_key ORDER BY reading_id)
)
SELECT reading_id, city_key, row_number() OVER (PARTITION BY city_key ORDER BY reading_id)::INT AS city_position,
       received_at, aqi
FROM (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY reading_id DESC) <= 50)
