SELECT 'kafka' AS source_type, entity_type, user_id, address_id, email, name, street, city,
       payload_ts, CASE WHEN NOT braced THEN msg_value END AS message, msg_value AS raw_message
FROM lenient_fields
WHERE msg_value IS NOT NULL
