-- with live_feed as message_feed
SELECT reading_id AS message_id, city_key, e.city, reported_time,
       e.* EXCLUDE (reading_id, city_key, city, received_at, observed_at)
FROM enrich_readings e JOIN live_feed USING (reading_id)
