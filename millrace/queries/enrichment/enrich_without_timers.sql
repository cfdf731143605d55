SELECT user_id, emitted_at + INTERVAL 300 SECOND AS published_at, name, email, address_count,
       address_ids[1] AS first_address_id, address_ids[-1] AS last_address_id
FROM emissions
WHERE mode = 'json' AND cause <> 'timer'
QUALIFY coalesce(lead(emitted_at) OVER (PARTITION BY user_id ORDER BY seq) > published_at, true)
