WITH nearest AS (
    SELECT position_id, (
        SELECT min({'km': 2 * 6371 * asin(least(1, sqrt(sin(radians(c.latitude - p.latitude) / 2) ^ 2
                        + cos(radians(p.latitude)) * cos(radians(c.latitude))
                          * sin(radians(c.longitude - p.longitude) / 2) ^ 2))),
                    'id': city_id, 'key': city_key})
        FROM city_registry c) AS best
    FROM (SELECT * FROM viewer_positions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) p
)
SELECT position_id, best.key AS city_key, floor(best.km + 0.5)::INT AS distance_km, aqi, risk_level
FROM nearest LEFT JOIN latest_scored l ON l.city_key = best.key
WHERE best IS NOT NULL
