SELECT user_id, strftime(emitted_at, '%Y-%m-%dT%H:%M:%S.%f') AS enriched_at, cause, name, email,
       address_count,
       coalesce(array_to_string([coalesce(id, '') FOR id IN e.address_ids], ','), '')
           AS address_ids,
       'user_with_addresses' AS enrichment_type
FROM emissions e
WHERE mode = 'json'
