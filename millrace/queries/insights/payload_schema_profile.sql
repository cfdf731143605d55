WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS object_count
    FROM payloads
    WHERE body IS NOT NULL AND origin <> 'change_messages'
), members AS (
    SELECT topic, msg_ts, object_count, field_name,
           list_reverse(json_type(body, '$.*'))[list_position(names, field_name)] AS parsed_type
    FROM (SELECT *, unnest(list_distinct(names)) AS field_name FROM objects)
)
SELECT topic, field_name,
       CASE WHEN parsed_type = 'VARCHAR' THEN 'string'
            WHEN parsed_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(parsed_type)
            ELSE 'number' END AS json_type,
       count(*) AS message_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
       count(*) / max(object_count) AS topic_share
FROM members
GROUP BY 1, 2, 3
