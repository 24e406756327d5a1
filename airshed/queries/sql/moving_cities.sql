SELECT city_key, IF(momentum > 10, 'BOTH_RISING', 'BOTH_FALLING') AS direction, momentum AS delta
FROM latest_scored
WHERE momentum NOT BETWEEN -10 AND 10
