SELECT a.topic, a.msg_partition, a.msg_offset, a.user_id, a.address_id, a.msg_ts,
       CASE WHEN count(u.seq) = 0 THEN 'no_user'
            WHEN min(u.msg_ts) < a.msg_ts THEN 'user_expired'
            ELSE 'user_too_late' END AS reason
FROM address_messages a
LEFT JOIN user_messages u ON u.user_id = a.user_id
GROUP BY a.topic, a.msg_partition, a.msg_offset, a.user_id, a.address_id, a.msg_ts
HAVING count(*) FILTER (abs(epoch_us(u.msg_ts) - epoch_us(a.msg_ts)) < 3600000000) = 0
