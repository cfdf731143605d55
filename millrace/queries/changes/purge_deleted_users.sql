WITH deleted AS (
    SELECT id::VARCHAR AS id
    FROM (FROM user_changes QUALIFY seq = max(seq) OVER (PARTITION BY id)) d
    WHERE op = 'd' AND NOT EXISTS (
        SELECT 1 FROM user_changes c
        WHERE c.op = 'c' AND c.log_file = d.log_file AND c.log_pos = d.log_pos
          AND c.log_row = d.log_row + 1
    )
)
SELECT topic, msg_ts::DATE AS msg_day,
       count(*) FILTER (purged) AS purged_count, count(*) FILTER (NOT purged) AS kept_count
FROM (
    SELECT *, coalesce(user_id IN (FROM deleted) OR msg_key IN (FROM deleted), false) AS purged
    FROM entity_fields
)
GROUP BY ALL
