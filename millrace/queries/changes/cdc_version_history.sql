SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS version_no, name, email,
       valid_from, valid_to, ended_by, ended_by IS NULL AS is_current
FROM (
    SELECT *, lead(valid_from) OVER steps AS valid_to, lead(op) OVER steps AS ended_by
    FROM (
        SELECT id, seq, op, new_name AS name, new_email AS email, changed_at AS valid_from
        FROM user_changes WHERE after_snapshot
        UNION ALL SELECT id, 0, 'r', name, email, NULL FROM users_snapshot
    )
    WINDOW steps AS (PARTITION BY id ORDER BY seq)
)
WHERE op <> 'd'
