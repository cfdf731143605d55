-- What the enrichment job on the wall clock publishes last for each user of one batch.
SELECT user_id,
       last(name ORDER BY place) FILTER (kind = 'user') AS name,
       last(email ORDER BY place) FILTER (kind = 'user') AS email,
       count(*) FILTER (kind = 'address') AS address_count,
       coalesce(string_agg(concat(address_id, '|', street, '|', city), ';' ORDER BY place)
                FILTER (kind = 'address'), '') AS addresses
FROM (SELECT *, (topic, msg_partition, msg_offset) AS place FROM lenient_fields)
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING bool_or(kind = 'user')
