SELECT * FROM urgent_alerts
