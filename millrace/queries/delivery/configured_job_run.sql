SELECT user_id, msg_ts + INTERVAL 60 SECOND AS published_at, entity_type, name, email,
       'kafka' AS source_type
FROM lenient_fields
WHERE user_id IS NOT NULL AND topic IN ('user-events', 'address-events')
QUALIFY coalesce(lead(msg_ts) OVER (PARTITION BY user_id ORDER BY seq) > published_at, true)
