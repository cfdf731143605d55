SELECT origin, topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value
FROM payloads
WHERE topic IN ('address-events', 'input-orders', 'user-changes', 'enriched-users')
