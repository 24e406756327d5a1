WITH RECURSIVE stressed AS (
    SELECT city_key, aqi FROM latest_scored SEMI JOIN city_registry USING (city_key) WHERE aqi > 150
), reach (city_key, aqi, other, other_aqi) AS (
    SELECT city_key, aqi, city_key, aqi FROM stressed
    UNION
    SELECT r.city_key, r.aqi, s.city_key, s.aqi
    FROM reach r JOIN neighbours ON city1 = r.other JOIN stressed s ON s.city_key = city2
)
SELECT city_key, aqi, min(other) AS hotspot_key, count(*) AS hotspot_size, max(other_aqi) AS peak_aqi,
       count(*) >= 3 AS regional_event
FROM reach
GROUP BY city_key, aqi
