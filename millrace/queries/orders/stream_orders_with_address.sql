SELECT o.topic, o.msg_partition, o.msg_offset, o.order_id, o.customer_id,
       count(a.seq) AS live_addresses,
       arg_max_null(a.address_id, a.seq) AS address_id, arg_max_null(a.city, a.seq) AS city
FROM order_fields o
LEFT JOIN address_messages a
       ON a.user_id = o.customer_id
      AND a.msg_ts <= o.msg_ts AND a.msg_ts > o.msg_ts - INTERVAL 1 HOUR
WHERE o.customer_id IS NOT NULL
GROUP BY o.topic, o.msg_partition, o.msg_offset, o.order_id, o.customer_id
