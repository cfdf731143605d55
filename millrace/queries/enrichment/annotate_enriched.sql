SELECT 'enriched' AS source_type, user_id, name, email, address_count,
       strftime(emitted_at, '%Y-%m-%dT%H:%M:%S.%f') AS enriched_at,
       'user_with_addresses' AS enrichment_type, 'user_address_enrichment' AS processed_by,
       user_id AS original_user_id
FROM emissions
WHERE mode = 'json'
