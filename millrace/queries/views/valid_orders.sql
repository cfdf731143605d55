-- What the order job publishes, apart from the time of processing.
SELECT topic, msg_partition, msg_offset, order_id, customer_id, product_id, quantity, price, status
FROM order_fields
WHERE length(order_id) >= 3 AND unit_price >= 0
