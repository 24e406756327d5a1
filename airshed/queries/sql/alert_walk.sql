-- Each city's alert candidates, decided one after the other, for several cooldowns.
WITH candidates AS (
    SELECT reading_id, e.city_key, received_at,
           CASE WHEN recovered THEN 'RECOVERY' WHEN anomaly THEN 'ANOMALY' WHEN aqi > 200 THEN 'ESCALATION'
                WHEN aqi > 150 AND aqi_deviation_percent > 20 THEN 'UPDATE' END AS alert_type,
           concat_ws('|', e.risk_level, floor(aqi_deviation_percent + 0.5)::BIGINT, aqi_trend, anomaly) AS fingerprint
    FROM enrich_readings e JOIN risk_transitions USING (reading_id)
    WHERE alert_type IS NOT NULL
), walks AS (
    SELECT list({'raised': [reading_id], 'micros': epoch_us(received_at), 'fingerprint': fingerprint,
                 'kind': alert_type} ORDER BY reading_id) AS steps,
           city_key, unnest([60, 300, 600, 3600, 21600]) AS cooldown_seconds
    FROM candidates
    GROUP BY city_key
), walked AS (
    SELECT cooldown_seconds, len(steps) AS candidate_count,
           unnest(list_reduce(steps, lambda state, step:
               IF(step.kind != 'RECOVERY' AND step.fingerprint = state.fingerprint
                      AND step.micros - state.micros < cooldown_seconds * 1e6,
                  state, struct_update(step, raised := state.raised || step.raised))).raised) AS reading_id
    FROM walks
)
SELECT * FROM walked JOIN candidates USING (reading_id)
