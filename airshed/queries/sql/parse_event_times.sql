WITH parsed AS (
    SELECT message_id, reported_time, received_at,
           IF(reported_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[-+]\d\d:\d\d)',
              TRY_CAST(reported_time AS TIMESTAMPTZ), NULL) AS iso,
           IF(regexp_full_match(reported_time, '[-+]?\d{1,14}'), TRY_CAST(reported_time AS BIGINT), NULL) AS millis
    FROM decode_messages JOIN reading_messages USING (message_id)
)
SELECT message_id, reported_time, coalesce(iso, epoch_ms(millis) AT TIME ZONE 'UTC', received_at) AS recorded_at,
       CASE WHEN iso IS NOT NULL THEN 'ISO' WHEN millis IS NOT NULL THEN 'EPOCH' ELSE 'ARRIVAL' END AS time_source
FROM parsed
