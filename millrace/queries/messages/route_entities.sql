SELECT topic, msg_partition, msg_offset, kind AS entity_type, f.entity_type IS NULL AS inferred,
       user_id, name, email, address_id, street, city, payload_ts
FROM entity_fields f
WHERE kind IN ('user', 'address') AND user_id IS NOT NULL
