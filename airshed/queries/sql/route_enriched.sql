-- Without the payload, whose layout is open.
SELECT reading_id, 'city-intelligence-events' AS topic, city AS message_key FROM enrich_readings
UNION ALL
SELECT reading_id, 'city-alert-events', city FROM alert_events
