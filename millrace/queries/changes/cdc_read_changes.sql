SELECT * EXCLUDE (msg_ts, msg_value, seq) FROM change_events
