-- Like entity_fields, with the fields found by searching the text.
SELECT *,
       coalesce(entity_type,
                CASE WHEN email IS NOT NULL OR name IS NOT NULL THEN 'user'
                     WHEN street IS NOT NULL OR address_id IS NOT NULL THEN 'address' END) AS kind,
       row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS seq
FROM (
    SELECT * EXCLUDE (found),
           found[1] AS entity_type, found[2] AS user_id, found[3] AS address_id, found[4] AS email,
           found[5] AS name, found[6] AS street, found[7] AS city, found[8] AS payload_ts
    FROM (
        SELECT *,
               msg_value LIKE '{%}' AS braced,
               CASE WHEN braced THEN [
                   regexp_replace(
                       nullif(regexp_extract(msg_value,
                                             '"' || field || '"\s*:\s*"?([^,}"]+)', 1), ''),
                       '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                   FOR field IN ['entity_type', 'user_id', 'address_id', 'email',
                                 'name', 'street', 'city', 'timestamp']
               ] END AS found
        FROM entity_messages
    )
)
