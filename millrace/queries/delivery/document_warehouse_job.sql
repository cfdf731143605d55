SELECT doc_json ->> 'user_id' AS user_id, doc_key, modified_at,
       doc_json ->> 'name' AS name, doc_json ->> 'email' AS email,
       coalesce(json_array_length(doc_json, '$.addresses'), 0)::INT AS address_count
FROM user_documents
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY modified_at DESC NULLS LAST, doc_key DESC) = 1
