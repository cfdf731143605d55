SELECT a.user_id, a.address_id, a.street, a.city, a.msg_ts AS updated_at,
       count(*) OVER versions AS message_count,
       u.user_id IS NOT NULL AS has_user, u.name, u.email
FROM address_messages a
LEFT JOIN (SELECT * FROM user_messages QUALIFY seq = max(seq) OVER (PARTITION BY user_id)) u
       ON u.user_id = a.user_id
WHERE a.address_id IS NOT NULL
WINDOW versions AS (PARTITION BY a.user_id, a.address_id)
QUALIFY a.seq = max(a.seq) OVER versions
