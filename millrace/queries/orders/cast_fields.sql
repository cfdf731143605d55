SELECT topic, msg_partition, msg_offset, field_name, as_text,
       CASE WHEN regexp_full_match(as_text, '[+-]?\d+') THEN try_cast(as_text AS INT) END AS as_int,
       CASE WHEN regexp_full_match(
                     as_text, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)\s*')
            THEN try_cast(regexp_replace(as_text, '[dDfF]?\s*$', '') AS DOUBLE) END AS as_double
FROM (
    SELECT *, unnest(['quantity', 'price']) AS field_name, unnest([quantity, price]) AS as_text
    FROM order_fields
)
