-- Per user message, the seconds until the next address of its key, if under an hour.
SELECT coalesce(channel, 'unknown') AS channel,
       (SELECT (epoch_us(min(a.msg_ts)) - epoch_us(u.msg_ts)) / 1e6
        FROM address_messages a
        WHERE a.user_id = u.user_id
          AND a.msg_ts >= u.msg_ts AND a.msg_ts < u.msg_ts + INTERVAL 1 HOUR) AS seconds
FROM user_messages u
