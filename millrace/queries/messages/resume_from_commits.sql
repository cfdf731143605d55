SELECT topic, msg_partition, msg_offset, msg_ts, msg_value
FROM entity_messages m
WHERE msg_offset >= (
    SELECT next_offset FROM offset_commits c
    WHERE group_id = 'user-enrichment-consumer'
      AND c.topic = m.topic AND c.msg_partition = m.msg_partition
    ORDER BY committed_at DESC, next_offset DESC LIMIT 1
)
