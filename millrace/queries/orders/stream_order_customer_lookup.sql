SELECT topic, msg_partition, msg_offset, order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN id IS NULL THEN 'unknown'
            ELSE 'found' END AS match_status,
       name, email
FROM order_fields
LEFT JOIN users_snapshot ON id::VARCHAR = customer_id
