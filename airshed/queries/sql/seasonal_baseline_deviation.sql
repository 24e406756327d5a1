WITH days AS (SELECT city_key, record_date, avg(aqi) AS avg_aqi FROM keyed_readings WHERE aqi >= 0 GROUP BY ALL)
SELECT d.city_key, record_date, avg_aqi, count(h.aqi) AS season_count, avg(h.aqi) AS season_aqi,
       avg((h.aqi < avg_aqi)::INT) AS share_below,
       IF(season_aqi > 0, (avg_aqi - season_aqi) / season_aqi * 100, NULL) AS deviation_pct
FROM days d LEFT JOIN clean_history h ON h.city_key = d.city_key AND month(obs_date) = month(record_date)
GROUP BY d.city_key, record_date, avg_aqi
