-- Without the payload, whose layout is open.
SELECT reading_id, message_type, city_key, city,
       row_number() OVER (PARTITION BY city_key ORDER BY reading_id, message_type = 'update') AS city_position,
       epoch_us(received_at) // 1000 AS sent_at_ms
FROM (SELECT reading_id, 'update' AS message_type FROM keyed_readings
      UNION ALL
      SELECT reading_id, 'alert' FROM alert_decisions)
JOIN keyed_readings USING (reading_id)
