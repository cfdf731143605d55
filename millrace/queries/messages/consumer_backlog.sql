SELECT c.group_id, c.topic, c.msg_partition, c.next_offset,
       count(m.msg_offset) AS unread_count, min(m.msg_ts) AS oldest_unread_ts
FROM (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, msg_partition
                               ORDER BY committed_at DESC, next_offset DESC) = 1
) c
LEFT JOIN (FROM entity_messages UNION ALL BY NAME FROM order_messages) m
       ON m.topic = c.topic AND m.msg_partition = c.msg_partition AND m.msg_offset >= c.next_offset
GROUP BY ALL
