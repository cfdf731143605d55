SELECT msg_ts, topic, msg_partition, msg_offset,
       user_id, name, email, address_id, street, city, payload_ts
FROM address_messages
