-- Keyed readings with the defaults that scoring needs.
SELECT * REPLACE (
    coalesce(aqi, 0) AS aqi,
    IF(isfinite(latitude), latitude, NULL) AS latitude,
    IF(isfinite(longitude), longitude, NULL) AS longitude,
    IF(isfinite(temperature), temperature, NULL) AS temperature,
    IF(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
    IF(isfinite(pm25), pm25, NULL) AS pm25,
    IF(isfinite(pm10), pm10, NULL) AS pm10,
    IF(isfinite(open_aq_pm25), open_aq_pm25, NULL) AS open_aq_pm25,
    IF(isfinite(open_aq_pm10), open_aq_pm10, NULL) AS open_aq_pm10,
    coalesce(nullif(validation_status, ''), 'UNAVAILABLE') AS validation_status,
    IF(isfinite(data_confidence_score) AND data_confidence_score > 0,
       printf('%.2f', least(data_confidence_score, 1))::DOUBLE, 0.5) AS data_confidence_score)
FROM keyed_readings
