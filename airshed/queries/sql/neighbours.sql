-- Registry cities at most 50 km apart, in both directions, and each city with itself.
SELECT a.city_key AS city1, b.city_key AS city2
FROM city_registry a JOIN city_registry b
  ON 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ^ 2
         + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) <= 50
