SELECT d.*, alert_state, message FROM alert_decisions d JOIN write_alert_history USING (reading_id)
