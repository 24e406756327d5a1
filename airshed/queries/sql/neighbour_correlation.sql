WITH hourly AS (
    SELECT city_key, floor(epoch(event_time) / 3600) AS hour, avg(aqi) AS aqi
    FROM keyed_readings WHERE aqi >= 0 GROUP BY city_key, hour
)
SELECT city1, city2, count(*) AS shared_hours,
       IF(count(DISTINCT a.aqi) > 1 AND count(DISTINCT b.aqi) > 1, corr(a.aqi, b.aqi), NULL) AS correlation
FROM neighbours JOIN hourly a ON a.city_key = city1 JOIN hourly b ON b.city_key = city2 AND b.hour = a.hour
WHERE city1 < city2
GROUP BY city1, city2
HAVING count(*) >= 12
