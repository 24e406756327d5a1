SELECT city_key, r.latitude, r.longitude, aqi, health_score, risk_level, aqi_trend,
       ['Good', 'Moderate', 'Unhealthy-S', 'Unhealthy', 'Very Unhealthy', 'Hazardous']
           [1 + len([b FOR b IN [50, 100, 150, 200, 300] IF aqi > b])] AS aqi_category,
       ['Excellent conditions', 'Good conditions, keep monitoring', 'Elevated stress, precautions advised',
        'Critical conditions, avoid exposure'][1 + len([b FOR b IN [75, 50, 25] IF health_score < b])] AS score_band
FROM latest_scored JOIN city_registry r USING (city_key)
