SELECT user_id, alert_at, count(*) AS user_count
FROM (SELECT user_id, msg_ts + INTERVAL 30 SECOND AS alert_at FROM user_messages) u
WHERE NOT EXISTS (
    SELECT 1 FROM address_messages a
    WHERE a.user_id = u.user_id AND a.msg_ts <= alert_at AND a.msg_ts > alert_at - INTERVAL 1 HOUR
)
GROUP BY ALL
