SELECT store_name, (recorded_at AT TIME ZONE 'UTC')::DATE AS record_date, count(*) AS rows_before,
       count(*) FILTER (expired) AS rows_removed, count(*) FILTER (NOT expired) AS rows_kept,
       min(recorded_at) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, recorded_at < (SELECT max(received_at) FROM readings) - INTERVAL 168 HOURS AS expired
      FROM newest_records)
GROUP BY ALL
