WITH parsed AS (
    SELECT message_id, TRY_CAST(payload AS JSON) AS j,
           [IF(isfinite(TRY_CAST(v || '' AS DOUBLE)), TRY_CAST(v || '' AS DOUBLE), NULL) FOR v IN json_extract(j,
               ['latitude', 'longitude', 'temperature', 'windSpeed', 'pm25', 'pm10', 'no2', 'o3', 'so2', 'co',
                'openAqPm25', 'openAqPm10', 'dataConfidenceScore'])] AS doubles,
           [IF(json_type(v) LIKE '%INT', TRY_CAST(v AS INT), NULL) FOR v IN json_extract(j,
               ['humidity', 'pressure', 'cloudPercentage', 'aqi'])] AS integers
    FROM reading_messages
)
SELECT message_id, coalesce(json_type(j) = 'OBJECT', false) AS well_formed,
       j ->> 'city' AS city, j ->> 'timestamp' AS reported_time, doubles[1] AS latitude, doubles[2] AS longitude,
       doubles[3] AS temperature, integers[1] AS humidity, integers[2] AS pressure, doubles[4] AS wind_speed,
       integers[3] AS cloud_percentage, j ->> 'weatherDescription' AS weather_description, integers[4] AS aqi,
       doubles[5] AS pm25, doubles[6] AS pm10, doubles[7] AS no2, doubles[8] AS o3, doubles[9] AS so2,
       doubles[10] AS co, j ->> 'source' AS source_name, j ->> 'apiVersion' AS api_version,
       doubles[11] AS open_aq_pm25, doubles[12] AS open_aq_pm10, j ->> 'validationStatus' AS validation_status,
       doubles[13] AS data_confidence_score
FROM parsed
