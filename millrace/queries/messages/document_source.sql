SELECT doc_key, 0 AS record_no, 'user' AS entity_type, doc_json ->> 'user_id' AS user_id,
       doc_json ->> 'name' AS name, doc_json ->> 'email' AS email,
       NULL AS address_id, NULL AS street, NULL AS city
FROM user_documents
UNION ALL
SELECT doc_key, place::INT, 'address', user_id, NULL, NULL,
       element ->> 'address_id', element ->> 'street', element ->> 'city'
FROM (
    SELECT doc_key, doc_json ->> 'user_id' AS user_id,
           unnest(json_extract(doc_json, '$.addresses[*]')) AS element,
           generate_subscripts(json_extract(doc_json, '$.addresses[*]'), 1) AS place
    FROM user_documents
)
WHERE json_type(element) = 'OBJECT'
