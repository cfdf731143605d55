SELECT id,
       CASE WHEN r.id IS NULL THEN 'missing'
            WHEN e.id IS NULL THEN 'extra'
            WHEN r.copies > 1 THEN 'duplicated'
            WHEN r.name IS DISTINCT FROM e.name OR r.email IS DISTINCT FROM e.email
            THEN 'different' END AS problem,
       coalesce(r.copies, 0) AS replica_rows, e.name AS expected_name, e.email AS expected_email
FROM current_users e
FULL JOIN (
    SELECT id, count(*) AS copies, min(name) AS name, min(email) AS email
    FROM users_replica
    GROUP BY id
) r USING (id)
WHERE problem IS NOT NULL
