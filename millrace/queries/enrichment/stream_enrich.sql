SELECT user_id, emitted_at, cause, name, email, address_count, address_ids[-1] AS last_address_id
FROM emissions
WHERE mode = 'json'
