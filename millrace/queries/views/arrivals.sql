-- Users and addresses that arrive in one batch, and so by position, with each key's counts so far.
SELECT *, count(*) FILTER (kind = 'user') OVER so_far AS users,
          count(*) FILTER (kind = 'address') OVER so_far AS addresses
FROM keyed_messages
WHERE kind IN ('user', 'address')
WINDOW so_far AS (PARTITION BY user_id ORDER BY topic, msg_partition, msg_offset)
