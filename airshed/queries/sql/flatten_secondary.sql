-- A quoted number keeps its quotes as text, and so does not cast.
SELECT DISTINCT fetch_id, latitude, longitude, fetched_at,
       TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.current.pm2_5') || '' AS DOUBLE) AS open_aq_pm25,
       TRY_CAST(json_extract(TRY_CAST(body AS JSON), '$.current.pm10') || '' AS DOUBLE) AS open_aq_pm10
FROM secondary_fetches
