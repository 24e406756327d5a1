WITH ranked AS (
    SELECT record_date, city_key, sum(health_score) / count(*) AS avg_health_score,
           row_number() OVER (PARTITION BY record_date ORDER BY avg_health_score, city_key) AS city_rank
    FROM scored_readings
    GROUP BY record_date, city_key
)
SELECT t.*, y.city_rank AS previous_rank, t.city_rank - y.city_rank AS rank_change
FROM ranked t LEFT JOIN ranked y ON y.city_key = t.city_key AND y.record_date = t.record_date - 1
