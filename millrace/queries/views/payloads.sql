-- Every message with its top-level names and values, last first; null unless it is a valid object.
-- DuckDB's parser tolerates trailing commas and NaN, and respells numbers unless they are quoted.
SELECT * EXCLUDE (quoted),
       list_reverse(json_keys(quoted)) AS names,
       list_reverse(json_extract_string(quoted, '$.*')) AS texts
FROM (
    SELECT *,
           regexp_replace(body, '"((?:[^"\\]|\\.)*)"|(-?\d[\d.eE+-]*)', '"\1\2"', 'g') AS quoted
    FROM (
        SELECT *,
               CASE WHEN json_valid(msg_value)
                     AND regexp_matches(msg_value, '^\s*\{')
                     AND NOT regexp_matches(regexp_replace(msg_value, '"(?:[^"\\]|\\.)*"', '0', 'g'),
                                            '(?i),\s*[}\]]|nan|inf')
                    THEN msg_value END AS body
        FROM (
            SELECT 'entity_messages' AS origin, * FROM entity_messages
            UNION ALL BY NAME SELECT 'order_messages' AS origin, * FROM order_messages
            UNION ALL BY NAME SELECT 'change_messages' AS origin, * FROM change_messages
        )
    )
)
