SELECT cooldown_seconds, city_key, candidate_count, count(*) AS emitted_count,
       candidate_count - count(*) AS suppressed_count
FROM alert_walk
GROUP BY cooldown_seconds, city_key, candidate_count
