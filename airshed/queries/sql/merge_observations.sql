SELECT p.*, w.* EXCLUDE (poll_id, city, fetched_at) FROM flatten_pollution p JOIN flatten_weather w USING (poll_id)
