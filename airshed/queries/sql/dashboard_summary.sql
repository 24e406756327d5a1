SELECT count(*) AS city_count,
       coalesce(floor((20 * sum(health_score) + count(*)) / (2 * nullif(count(*), 0))) / 10, 0) AS average_health_score,
       count(*) FILTER (aqi BETWEEN 151 AND 200) AS high_risk_count,
       count(*) FILTER (aqi BETWEEN 101 AND 150) AS elevated_count,
       count(*) FILTER (aqi > 150) AS urgent_count,
       round(avg(aqi))::INT AS header_aqi, round(avg(health_score))::INT AS header_score,
       (SELECT least(count(*), 100)::INT FROM alert_decisions) AS alerts_held
FROM latest_scored
