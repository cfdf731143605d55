SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS version_no,
       msg_ts, name, email
FROM (
    SELECT * FROM user_messages
    QUALIFY lag([name, email]) OVER (PARTITION BY user_id ORDER BY seq)
            IS DISTINCT FROM [name, email]
)
