SELECT a.city_key AS city1, b.city_key AS city2, direction, a.delta AS delta1, b.delta AS delta2
FROM moving_cities a JOIN moving_cities b USING (direction)
WHERE a.city_key < b.city_key
