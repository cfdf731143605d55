SELECT topic, msg_partition, msg_offset, 'order_id' AS field_name,
       CASE WHEN order_id IS NULL THEN 'required' ELSE 'min_length' END AS rule_name,
       order_id AS field_value
FROM order_fields
WHERE order_id IS NULL OR length(order_id) < 3
UNION ALL
SELECT topic, msg_partition, msg_offset, 'price',
       CASE WHEN price IS NULL THEN 'required' ELSE 'min_value' END, price
FROM order_fields
WHERE unit_price IS NULL OR unit_price < 0
