SELECT user_id, emitted_at AS fired_at, name, email, address_count,
       (SELECT count(*) FROM address_messages a
        WHERE a.user_id = e.user_id
          AND a.msg_ts <= e.emitted_at
          AND a.msg_ts > e.emitted_at - INTERVAL 30 SECOND)::INT AS new_addresses
FROM emissions e
WHERE mode = 'json' AND cause = 'timer'
