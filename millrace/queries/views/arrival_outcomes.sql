-- Per user message, whether an address followed within the timeout and whether it is learned from.
SELECT topic, msg_partition, msg_offset, channel,
       EXISTS (SELECT 1 FROM address_messages a
               WHERE a.user_id = u.user_id
                 AND a.msg_ts > u.msg_ts AND a.msg_ts <= u.msg_ts + INTERVAL 30 SECOND) AS followed,
       msg_ts < '2025-03-24' AS in_training
FROM user_messages u
