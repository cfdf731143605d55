SELECT topic, msg_partition, msg_offset, order_id,
       strftime(msg_ts, '%Y-%m-%dT%H:%M:%S.%f') AS processed_time
FROM order_fields
