SELECT user_id, msg_ts, topic, msg_partition, msg_offset, name, email
FROM user_messages
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
