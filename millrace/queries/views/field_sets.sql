-- Per message with any field: its stated type, whether it is learned from, and its other fields.
SELECT topic, msg_partition, msg_offset,
       CASE WHEN stated IN ('user', 'address') THEN stated END AS known_type,
       known_type IS NOT NULL AND msg_ts < '2025-03-24' AS in_training,
       list_sort([name FOR name IN present IF name <> 'entity_type']) AS other_names
FROM (
    SELECT *, texts[list_position(names, 'entity_type')] AS stated,
           [name FOR name IN list_distinct(names)
                 IF texts[list_position(names, name)] IS NOT NULL] AS present
    FROM payloads
)
WHERE origin = 'entity_messages' AND len(present) > 0
