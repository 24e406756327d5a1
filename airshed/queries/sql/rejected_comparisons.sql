SELECT request_id, city_text, IF(names > 5, 'TOO_MANY_CITIES', 'TOO_FEW_CITIES') AS reason
FROM (SELECT *, coalesce(len(string_split(rtrim(city_text, ','), ',')), 0) AS names FROM api_requests)
WHERE endpoint = 'compare' AND names NOT BETWEEN 2 AND 5
