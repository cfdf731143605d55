-- User and address messages with their parsed fields, their type, and their rank in message order.
SELECT *,
       coalesce(entity_type,
                CASE WHEN email IS NOT NULL OR name IS NOT NULL THEN 'user'
                     WHEN street IS NOT NULL OR address_id IS NOT NULL THEN 'address' END) AS kind,
       row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS seq
FROM (
    SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value, body,
           texts[list_position(names, 'entity_type')] AS entity_type,
           texts[list_position(names, 'user_id')] AS user_id,
           texts[list_position(names, 'address_id')] AS address_id,
           texts[list_position(names, 'email')] AS email,
           texts[list_position(names, 'name')] AS name,
           texts[list_position(names, 'street')] AS street,
           texts[list_position(names, 'city')] AS city,
           texts[list_position(names, 'channel')] AS channel,
           texts[list_position(names, 'timestamp')] AS payload_ts
    FROM payloads
    WHERE origin = 'entity_messages'
)
