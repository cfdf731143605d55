SELECT topic, msg_partition, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'no_payload'
            WHEN body IS NULL THEN 'not_an_object'
            WHEN kind IS NULL THEN 'no_type'
            WHEN kind NOT IN ('user', 'address') THEN 'unknown_type'
            WHEN user_id IS NULL THEN 'no_user_id' END AS reason,
       kind AS entity_type, msg_value
FROM entity_fields
WHERE reason IS NOT NULL
