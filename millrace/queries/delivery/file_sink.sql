SELECT unnest(['json', 'parquet']) AS file_format, topic, msg_partition, msg_offset,
       msg_ts::DATE AS msg_day, order_id, customer_id, product_id, quantity, price, status
FROM order_fields
