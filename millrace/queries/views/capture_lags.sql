-- Per published insert, update and delete, the milliseconds since it happened.
SELECT msg_ts::DATE AS msg_day, epoch_us(msg_ts) // 1000 - changed_ms AS lag_ms
FROM (SELECT *, try_cast(body ->> '$.source.ts_ms' AS BIGINT) AS changed_ms FROM payloads)
WHERE origin = 'change_messages' AND (body ->> 'op') IN ('c', 'u', 'd') AND changed_ms > 0
