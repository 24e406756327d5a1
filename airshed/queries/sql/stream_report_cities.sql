SELECT city_key, city_rank, r.city, r.health_score, r.aqi, r.risk_level, anomaly, direction, delta
FROM city_rankings r JOIN latest_scored USING (city_key) LEFT JOIN moving_cities USING (city_key)
QUALIFY count(*) OVER () >= 3
