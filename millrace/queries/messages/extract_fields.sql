SELECT topic, msg_partition, msg_offset,
       entity_type, user_id, address_id, email, name, street, city, payload_ts,
       CASE WHEN NOT regexp_matches(msg_value, '(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$')
            THEN msg_value END AS message
FROM entity_fields
