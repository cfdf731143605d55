-- The emissions that no other of the same key follows within a minute.
SELECT mode, user_id, emitted_at + INTERVAL 60 SECOND AS published_at,
       name, email, address_count, addresses
FROM emissions
QUALIFY coalesce(
    lead(emitted_at) OVER (PARTITION BY mode, user_id ORDER BY emitted_at, seq) > published_at,
    true)
