-- with clean_history as combined_history
WITH earlier AS (
    SELECT city_key, count(*) AS n, sum(aqi::DECIMAL(18, 6)) AS total
    FROM screened_days WHERE outcome = 'ACCEPTED' GROUP BY city_key
)
SELECT b.*, record_count - coalesce(n, 0) AS added_count,
       floor((20 * total + n)::DOUBLE / (2 * n)) / 10 AS previous_average_aqi
FROM city_baselines b LEFT JOIN earlier USING (city_key)
