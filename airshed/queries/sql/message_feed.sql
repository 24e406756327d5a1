-- Decoded messages as a live feed.
SELECT message_id AS reading_id, received_at, NULL::TIMESTAMPTZ AS observed_at, d.* EXCLUDE (message_id)
FROM decode_messages d JOIN reading_messages USING (message_id)
