SELECT unnest(['relay', 'archive']) AS sink_name, *
FROM (
    SELECT topic, msg_partition, count(*) AS record_count,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) - count(msg_value) AS null_payloads,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes
    FROM entity_messages
    GROUP BY ALL
)
