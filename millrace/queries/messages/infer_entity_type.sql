SELECT topic, entity_type AS stated_type, kind AS resolved_type, count(*) AS message_count
FROM entity_fields
GROUP BY ALL
