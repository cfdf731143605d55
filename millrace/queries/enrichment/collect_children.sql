SELECT user_id, name, email,
       coalesce(address_count, 0)::INT AS address_count, coalesce(addresses, '') AS addresses
FROM (SELECT * FROM user_messages QUALIFY seq = max(seq) OVER (PARTITION BY user_id))
LEFT JOIN (
    SELECT user_id, count(*) AS address_count,
           string_agg(concat(address_id, '|', street, '|', city), ';' ORDER BY seq) AS addresses
    FROM address_messages
    GROUP BY user_id
) USING (user_id)
