SELECT reading_id, city_key, received_at, alert_type, fingerprint FROM alert_walk WHERE cooldown_seconds = 600
