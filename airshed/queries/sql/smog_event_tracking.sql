WITH RECURSIVE smog AS (
    SELECT city_key, record_date FROM keyed_readings SEMI JOIN city_registry USING (city_key)
    WHERE aqi >= 0 GROUP BY ALL HAVING avg(aqi) > 150
), reach (city_key, record_date, other, other_date) AS (
    SELECT city_key, record_date, city_key, record_date FROM smog
    UNION
    SELECT r.city_key, r.record_date, s.city_key, s.record_date
    FROM reach r JOIN neighbours ON city1 = r.other
    JOIN smog s ON s.city_key = city2 AND abs(s.record_date - r.other_date) <= 1
)
SELECT city_key, record_date, min(other_date) AS origin_date, first(other ORDER BY other_date, other) AS origin_city,
       max(other_date) AS end_date, count(DISTINCT other) AS event_cities, count(*) AS event_size
FROM reach
GROUP BY city_key, record_date
