SELECT n.id, side,
       CASE WHEN present AND s.id IS NULL THEN 'missing'
            WHEN NOT present AND s.id IS NOT NULL THEN 'extra'
            WHEN n.name IS DISTINCT FROM s.name OR n.email IS DISTINCT FROM s.email
            THEN 'different' END AS problem,
       log_file, log_pos, log_row
FROM (
    SELECT *, 'before' AS side, op <> 'd' AS present, new_name AS name, new_email AS email
    FROM user_changes WHERE NOT after_snapshot QUALIFY seq = max(seq) OVER (PARTITION BY id)
    UNION ALL
    SELECT *, 'after', op <> 'c', old_name, old_email
    FROM user_changes WHERE after_snapshot QUALIFY seq = min(seq) OVER (PARTITION BY id)
) n
LEFT JOIN users_snapshot s ON s.id = n.id
WHERE problem IS NOT NULL
