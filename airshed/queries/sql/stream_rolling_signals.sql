SELECT * FROM rolling_aqi_signals
