SELECT city_key, obs_date, aqi, pm25, pm10, temperature, humidity FROM screened_days WHERE outcome = 'ACCEPTED'
