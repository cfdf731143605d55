-- The users table after all logged changes.
WITH deciding AS (
    SELECT * FROM user_changes WHERE after_snapshot QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT id, new_name AS name, new_email AS email, op AS last_op, changed_at FROM deciding
WHERE op <> 'd'
UNION ALL
SELECT id, name, email, 'r', NULL FROM users_snapshot WHERE id NOT IN (SELECT id FROM deciding)
