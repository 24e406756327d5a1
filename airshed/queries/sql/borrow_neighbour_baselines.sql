WITH RECURSIVE filled (city_key, baseline_aqi, fill_round) USING KEY (city_key) AS (
    SELECT city_key, average_aqi, 0 FROM city_registry JOIN city_baselines USING (city_key)
    UNION ALL
    SELECT city2, avg(baseline_aqi), max(fill_round) + 1
    FROM filled JOIN neighbours ON city1 = city_key
    WHERE city2 NOT IN (SELECT city_key FROM recurring.filled)
    GROUP BY city2
)
SELECT city_key, baseline_aqi, fill_round FROM city_registry LEFT JOIN filled USING (city_key)
