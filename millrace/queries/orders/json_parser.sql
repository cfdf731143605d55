SELECT msg_ts, topic, msg_partition, msg_offset,
       order_id, customer_id, product_id, quantity, price, status
FROM order_fields
