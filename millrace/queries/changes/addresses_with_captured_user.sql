SELECT a.topic, a.msg_partition, a.msg_offset, a.user_id, a.address_id,
       CASE WHEN c.op = 'd' THEN 'deleted'
            WHEN c.op IS NOT NULL THEN 'changed'
            WHEN s.id IS NOT NULL THEN 'snapshot'
            ELSE 'unknown' END AS user_state,
       CASE WHEN c.op IS NULL THEN s.name ELSE c.new_name END AS name,
       CASE WHEN c.op IS NULL THEN s.email ELSE c.new_email END AS email
FROM address_messages a
LEFT JOIN users_snapshot s ON s.id::VARCHAR = a.user_id
LEFT JOIN (FROM user_changes WHERE after_snapshot) c
       ON c.id::VARCHAR = a.user_id AND c.changed_at <= a.msg_ts
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY c.seq DESC) = 1
