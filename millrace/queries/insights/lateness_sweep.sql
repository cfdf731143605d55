SELECT topic, lateness_seconds,
       count(*) FILTER (reached > msg_ts + to_seconds(lateness_seconds)) AS too_late_count,
       count(*) AS message_count, too_late_count / message_count AS too_late_share
FROM (
    SELECT *, unnest([0, 60, 600, 3600, 86400, 604800]) AS lateness_seconds
    FROM (
        SELECT topic, msg_ts,
               max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS reached
        FROM entity_messages
    )
)
GROUP BY topic, lateness_seconds
