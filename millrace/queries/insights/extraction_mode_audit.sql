SELECT topic, field_name,
       count(*) FILTER (parsed = found) AS same_count,
       count(*) FILTER (parsed <> found) AS different_count,
       count(*) FILTER (parsed IS NOT NULL AND found IS NULL) AS strict_only,
       count(*) FILTER (parsed IS NULL AND found IS NOT NULL) AS lenient_only,
       count(*) FILTER (parsed IS NULL AND found IS NULL) AS absent_count
FROM (
    SELECT topic,
           unnest(['entity_type', 'user_id', 'address_id', 'email',
                   'name', 'street', 'city', 'timestamp']) AS field_name,
           unnest([s.entity_type, s.user_id, s.address_id, s.email,
                   s.name, s.street, s.city, s.payload_ts]) AS parsed,
           unnest([l.entity_type, l.user_id, l.address_id, l.email,
                   l.name, l.street, l.city, l.payload_ts]) AS found
    FROM entity_fields s
    JOIN lenient_fields l USING (topic, msg_partition, msg_offset)
)
GROUP BY ALL
