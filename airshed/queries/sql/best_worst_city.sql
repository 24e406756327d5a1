SELECT request_id, count(*) AS city_count, first(city ORDER BY health_score DESC, list_position) AS best_city,
       first(city ORDER BY health_score, list_position) AS worst_city
FROM compare_cities
GROUP BY request_id
