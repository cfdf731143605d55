SELECT topic, date_trunc('hour', msg_ts) AS hour_start,
       count(*) FILTER (routed AND kind = 'user') AS user_count,
       count(*) FILTER (routed AND kind = 'address') AS address_count,
       count(*) FILTER (NOT routed) AS rejected_count,
       count(*) FILTER (routed AND entity_type IS NULL) AS inferred_count,
       rejected_count / count(*) AS rejected_share
FROM (
    SELECT *, coalesce(kind IN ('user', 'address') AND user_id IS NOT NULL, false) AS routed
    FROM entity_fields
)
GROUP BY topic, hour_start
