-- The advice texts by risk group and trend.
WITH advice (risk_group, trend, text) AS (VALUES
    ('URGENT', 'RISING', 'Air quality is dangerously poor and worsening due to {d}. '
                         || 'Avoid all outdoor activity. Wear N95 mask if you must go out.'),
    ('URGENT', 'FALLING', 'Very poor air quality ({d}) but improving. Stay indoors until AQI drops below 150.'),
    ('URGENT', 'STABLE', 'Sustained high pollution ({d}, AQI {aqi}). Limit outdoor exposure. Keep windows closed.'),
    ('ELEVATED', 'RISING', 'Air quality deteriorating ({d}). '
                           || 'Sensitive groups should head indoors. Others limit outdoor time.'),
    ('ELEVATED', 'FALLING', 'Elevated pollution ({d}) is improving — conditions should return to normal soon.'),
    ('ELEVATED', 'STABLE', 'Moderately poor air quality ({d}). Outdoor exercise not recommended for sensitive groups.'),
    ('NORMAL', 'RISING', 'Air quality is currently acceptable but trending worse ({d}). Monitor updates.'),
    ('NORMAL', 'FALLING', 'Conditions are improving. Good time for outdoor activities.'),
    ('NORMAL', 'STABLE', 'Air quality is good. Safe for all outdoor activities.')
)
SELECT reading_id, replace(replace(text, '{d}', primary_driver), '{aqi}', aqi::TEXT) AS recommendation
FROM scored_readings JOIN advice ON trend = aqi_trend AND risk_group = IF(aqi > 150, 'URGENT', risk_level)
