WITH named AS (
    SELECT *,
           (SELECT coalesce(list(city ORDER BY city_key), []) FROM flagged_cities WHERE is_anomalous) AS anomalous,
           (SELECT coalesce(list(city ORDER BY city_key), []) FROM flagged_cities WHERE is_high_risk) AS high_risk
    FROM network_figures
)
SELECT city_count, avg_aqi, avg_health_score, avg_pm25, aqi_spread, trend_consensus, regional_event,
       anomalous AS anomalous_cities, high_risk AS high_risk_cities, worst_city, best_city, pair_count,
       concat_ws(' ',
           format('{} is under the most stress (score {}), while {} leads (score {}). Gap: {} points.',
                  worst_city, worst_score, best_city, best_score, best_score - worst_score),
           IF(regional_event, format('Regional pollution event detected across {}.',
                                     array_to_string(IF(anomalous_count > 0, anomalous, high_risk), ', ')), NULL),
           (SELECT format('Pollution in {} and {} is moving together ({}).', city1, city2, direction)
            FROM co_moving_pairs ORDER BY city1, city2 LIMIT 1),
           printf('Network trend: %s. AQI spread: %.1f (std dev).', trend_consensus, aqi_spread)) AS insight
FROM named
WHERE city_count >= 3
