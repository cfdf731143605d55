SELECT state_at, count(*) FILTER (has_user) AS live_users, sum(addresses)::BIGINT AS live_addresses,
       coalesce(sum(addresses) FILTER (NOT has_user), 0)::BIGINT AS waiting_addresses,
       max(addresses) AS longest_list
FROM (
    SELECT state_at, user_id,
           bool_or(kind = 'user') AS has_user, count(*) FILTER (kind = 'address') AS addresses
    FROM (
        SELECT *, time_bucket(INTERVAL 10 MINUTE, msg_ts) + to_minutes(unnest(range(0, 80, 10)))
                  AS state_at
        FROM entity_fields
        WHERE kind IN ('user', 'address') AND user_id IS NOT NULL
    )
    WHERE msg_ts <= state_at AND msg_ts > state_at - INTERVAL 1 HOUR
    GROUP BY ALL
)
GROUP BY state_at
