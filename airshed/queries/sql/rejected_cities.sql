SELECT city_id, city,
       CASE WHEN coalesce(trim(city, E' \t\n\x0B\f\r'), '') = '' THEN 'NO_NAME'
            WHEN (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE THEN 'BAD_COORDINATES' END AS reason
FROM cities
WHERE reason IS NOT NULL
