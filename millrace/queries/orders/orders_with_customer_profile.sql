SELECT o.topic, o.msg_partition, o.msg_offset, o.order_id, o.customer_id,
       arg_max_null(e.name, e.seq) FILTER (kind = 'user') AS name,
       arg_max_null(e.email, e.seq) FILTER (kind = 'user') AS email,
       arg_max_null(e.address_id, e.seq) FILTER (kind = 'address') AS address_id,
       arg_max_null(e.street, e.seq) FILTER (kind = 'address') AS street,
       arg_max_null(e.city, e.seq) FILTER (kind = 'address') AS city
FROM order_fields o
LEFT JOIN entity_fields e ON e.user_id = o.customer_id AND e.msg_ts <= o.msg_ts
GROUP BY o.topic, o.msg_partition, o.msg_offset, o.order_id, o.customer_id
