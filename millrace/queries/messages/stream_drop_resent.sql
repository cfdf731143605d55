SELECT DISTINCT topic, msg_ts, msg_key, msg_value FROM entity_messages
