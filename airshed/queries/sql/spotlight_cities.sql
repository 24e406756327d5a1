SELECT spotlight, city_key, city, aqi, health_score, risk_level, aqi_trend, aqi_deviation_percent
FROM ((SELECT 'TOP_RISK' AS spotlight, * FROM latest_per_city ORDER BY health_score, city_key LIMIT 1)
      UNION ALL
      (SELECT 'MOST_IMPROVED', * FROM latest_per_city WHERE aqi_trend = 'FALLING'
       ORDER BY aqi_deviation_percent, city_key LIMIT 1))
