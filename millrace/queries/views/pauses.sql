-- The seconds between successive distinct times of one topic and key.
SELECT topic,
       (epoch_us(msg_ts)
        - lag(epoch_us(msg_ts)) OVER (PARTITION BY topic, user_id ORDER BY msg_ts)) / 1e6 AS seconds
FROM keyed_messages
QUALIFY seconds > 0
