SELECT topic,
       CASE WHEN msg_value IS NULL THEN 'no_payload'
            WHEN kind IS NULL THEN 'no_type'
            WHEN kind NOT IN ('user', 'address') THEN 'unknown_type'
            WHEN user_id IS NULL THEN 'no_user_id'
            ELSE 'accepted' END AS outcome,
       coalesce(kind, '') AS entity_type,
       count(*) AS record_count
FROM lenient_fields
GROUP BY 1, 2, 3
