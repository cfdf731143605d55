SELECT topic, msg_partition, count(*) AS message_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       count(*) FILTER (lateness > 0) AS late_count,
       greatest(max(lateness), 0) AS max_lateness_micros
FROM (
    SELECT *, max(epoch_us(msg_ts)) OVER earlier - epoch_us(msg_ts) AS lateness
    FROM entity_messages
    WINDOW earlier AS (PARTITION BY topic, msg_partition ORDER BY msg_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY topic, msg_partition
