SELECT city_key, row_number() OVER (ORDER BY health_score, city_key) AS city_rank, city, health_score, aqi,
       risk_level, aqi_trend, data_confidence_score
FROM latest_scored
