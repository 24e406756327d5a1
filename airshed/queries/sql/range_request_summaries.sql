WITH asked AS (
    SELECT *, CASE lower(time_range) WHEN '1h' THEN 1 WHEN '12h' THEN 12 WHEN '24h' THEN 24 WHEN '48h' THEN 48
                                     WHEN '7d' THEN 168 ELSE 6 END AS range_hours
    FROM api_requests
    WHERE endpoint = 'range'
)
SELECT request_id, range_hours, count(reading_id) AS reading_count, avg(aqi) AS avg_aqi,
       last(reading_id ORDER BY event_time, reading_id) AS newest_reading_id
FROM asked LEFT JOIN prepared_readings
  ON city_key = lower(city_text) AND event_time BETWEEN requested_at - to_hours(range_hours) AND requested_at
GROUP BY request_id, range_hours
