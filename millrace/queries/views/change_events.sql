-- The messages of the change topic that are usable changes, with their rank in delivery order.
SELECT * REPLACE (id::BIGINT AS id),
       row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS seq
FROM (
    SELECT topic, msg_partition, msg_offset, msg_ts, msg_value,
           body ->> '$.op' AS op,
           CASE WHEN op = 'd' THEN body ->> '$.before.id' ELSE body ->> '$.after.id' END AS id,
           body ->> '$.before.name' AS before_name, body ->> '$.before.email' AS before_email,
           body ->> '$.after.name' AS after_name, body ->> '$.after.email' AS after_email,
           body ->> '$.source.db' AS source_db, body ->> '$.source.table' AS source_table,
           body ->> '$.source.file' AS log_file,
           try_cast(body ->> '$.source.pos' AS BIGINT) AS log_pos,
           try_cast(body ->> '$.source.row' AS INT) AS log_row,
           try_cast(body ->> '$.source.ts_ms' AS BIGINT) AS source_ts_ms
    FROM payloads
    WHERE origin = 'change_messages'
)
WHERE op IN ('r', 'c', 'u', 'd') AND regexp_full_match(id, '[+-]?\d+')
