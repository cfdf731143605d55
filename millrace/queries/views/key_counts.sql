-- The exact number of messages per topic and key, next to the topic's total.
SELECT topic, user_id, count(*) AS message_count,
       sum(count(*)) OVER (PARTITION BY topic) AS topic_count
FROM keyed_messages
GROUP BY topic, user_id
