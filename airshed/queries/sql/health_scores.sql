WITH measures AS (
    SELECT *, [greatest(aqi, 0) / 300, greatest(pm25, 0) / 100, greatest(temperature, 0) / 50,
               greatest(humidity, 0) / 100] AS shares
    FROM prepared_readings
)
SELECT reading_id,
       (10 * len([b FOR b IN [50, 100, 150] IF aqi > b]) + 15 * len([b FOR b IN [200, 300] IF aqi > b]))::DOUBLE
           AS aqi_penalty,
       (10 * len([b FOR b IN [35, 60] IF pm25 > b]))::DOUBLE AS pm25_penalty,
       IF(temperature > 35, 5, 0)::DOUBLE AS temperature_penalty,
       IF(humidity > 80, 5, 0)::DOUBLE AS humidity_penalty,
       100 - aqi_penalty - pm25_penalty - temperature_penalty - humidity_penalty AS health_score,
       ['NORMAL', 'ELEVATED', 'HIGH_RISK', 'SEVERE'][1 + len([b FOR b IN [100, 150, 200] IF aqi > b])] AS risk_level,
       ['AQI', 'PM2.5', 'temperature', 'humidity'][list_position(shares, list_max(shares))] AS primary_driver
FROM measures
