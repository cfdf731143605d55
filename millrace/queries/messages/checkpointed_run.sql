SELECT user_id,
       count(*) FILTER (kind = 'user') AS user_count,
       count(*) FILTER (kind = 'address') AS address_count,
       max(msg_ts) AS last_seen,
       arg_max_null(name, seq) FILTER (kind = 'user') AS name
FROM entity_fields
WHERE kind IN ('user', 'address') AND user_id IS NOT NULL
GROUP BY user_id
