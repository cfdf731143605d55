SELECT user_id, max(msg_ts) + INTERVAL 300 SECOND AS published_at, min(msg_ts) AS started_at,
       count(*) AS burst_size, arg_max_null(name, seq) AS name, arg_max_null(email, seq) AS email
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY seq) AS burst
    FROM (
        SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY user_id ORDER BY seq)
                           + INTERVAL 300 SECOND AS opens
        FROM user_messages
    )
)
GROUP BY user_id, burst
