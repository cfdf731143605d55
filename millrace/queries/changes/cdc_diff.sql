SELECT coalesce(b.id, a.id) AS id,
       CASE WHEN b.id IS NULL THEN 'c' WHEN a.id IS NULL THEN 'd' ELSE 'u' END AS op,
       b.name AS before_name, b.email AS before_email, a.name AS after_name, a.email AS after_email
FROM users_backup b
FULL JOIN users_snapshot a ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.email IS DISTINCT FROM b.email
