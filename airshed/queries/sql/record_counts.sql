SELECT city_key, count(*) FILTER (store_name = 'metrics') AS metric_count,
       count(*) FILTER (store_name = 'alerts') AS alert_count
FROM newest_records
GROUP BY city_key
