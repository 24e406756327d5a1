SELECT city_key, city, row_number() OVER (ORDER BY city_key) AS list_position FROM city_baselines
