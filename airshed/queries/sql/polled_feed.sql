-- Ingested polls as a live feed.
SELECT poll_id AS reading_id, observed_at AS received_at, * EXCLUDE (poll_id) FROM ingest_polls
