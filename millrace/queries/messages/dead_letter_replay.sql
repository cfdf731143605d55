SELECT * FROM (
    SELECT topic, msg_partition, msg_offset,
           coalesce(tidy, CASE WHEN coalesce(email, name) IS NOT NULL THEN 'user'
                               WHEN coalesce(street, address_id) IS NOT NULL THEN 'address'
                          END) AS entity_type,
           coalesce(r.user_id, msg_key) AS user_id,
           tidy IS DISTINCT FROM r.entity_type AS type_repaired,
           r.user_id IS NULL AS id_repaired
    FROM (
        SELECT *, nullif(lower(trim(entity_type, ' ')), '') AS tidy
        FROM entity_fields
        WHERE kind IS NULL OR kind NOT IN ('user', 'address') OR user_id IS NULL
    ) r
)
WHERE entity_type IN ('user', 'address') AND user_id IS NOT NULL
