SELECT request_id, count(city_key) AS match_count, min(city_key) AS first_match
FROM api_requests LEFT JOIN (SELECT DISTINCT city_key FROM keyed_readings)
  ON coalesce(trim(city_text, E' \t\n\x0B\f\r'), '') = '' OR contains(city_key, lower(city_text))
WHERE endpoint = 'search'
GROUP BY request_id
