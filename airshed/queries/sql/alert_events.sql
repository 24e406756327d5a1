SELECT * FROM enrich_readings WHERE aqi > 100 OR anomaly
