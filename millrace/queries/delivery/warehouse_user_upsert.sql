SELECT user_id, name, email, msg_ts
FROM user_messages
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
