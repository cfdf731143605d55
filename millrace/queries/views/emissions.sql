-- Every emission of the enrichment under each extraction mode, by comparing all pairs of a key.
WITH routed AS (
    SELECT * FROM (
        SELECT 'json' AS mode, * FROM entity_fields
        UNION ALL BY NAME SELECT 'lenient' AS mode, * FROM lenient_fields
    )
    WHERE kind IN ('user', 'address') AND user_id IS NOT NULL
), moments AS (
    SELECT mode, user_id, msg_ts AS emitted_at, seq, kind AS cause FROM routed
    UNION
    SELECT mode, user_id, msg_ts + INTERVAL 30 SECOND, 1::BIGINT << 62, 'timer' FROM routed
    WHERE kind = 'user'
)
SELECT m.*,
       arg_max_null(r.name, r.seq) FILTER (r.kind = 'user') AS name,
       arg_max_null(r.email, r.seq) FILTER (r.kind = 'user') AS email,
       count(*) FILTER (r.kind = 'address')::INT AS address_count,
       coalesce(list(r.address_id ORDER BY r.seq) FILTER (r.kind = 'address'), []) AS address_ids,
       coalesce(string_agg(concat(r.address_id, '|', r.street, '|', r.city), ';' ORDER BY r.seq)
                FILTER (r.kind = 'address'), '') AS addresses
FROM moments m
JOIN routed r
  ON r.mode = m.mode AND r.user_id = m.user_id AND r.seq <= m.seq
 AND r.msg_ts <= m.emitted_at AND r.msg_ts > m.emitted_at - INTERVAL 1 HOUR
GROUP BY m.mode, m.user_id, m.emitted_at, m.seq, m.cause
HAVING bool_or(r.kind = 'user')
