SELECT lower(trim(city, E' \t\n\x0B\f\r')) AS city_key, city_id, trim(city, E' \t\n\x0B\f\r') AS city,
       latitude, longitude, count(*) OVER (PARTITION BY city_key) AS entry_count
FROM cities ANTI JOIN rejected_cities USING (city_id)
QUALIFY city_id = min(city_id) OVER (PARTITION BY city_key)
