WITH marked AS (
    SELECT *, (lag(aqi) OVER w > 150 AND epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 3 * 3600e6)
              IS NOT TRUE AS opens
    FROM keyed_readings
    WHERE aqi IS NOT NULL
    WINDOW w AS (PARTITION BY city_key ORDER BY event_time, reading_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY city_key ORDER BY event_time, reading_id) AS episode FROM marked
)
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, city_key, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS reading_count, max(aqi) AS peak_aqi, avg(aqi) AS avg_aqi
FROM numbered
WHERE aqi > 150
GROUP BY city_key, episode
