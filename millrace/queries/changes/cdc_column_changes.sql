SELECT DISTINCT log_file, log_pos, log_row, column_name, source_db, source_table, id, changed_at,
       old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'set'
            WHEN new_value IS NULL THEN 'cleared'
            ELSE 'changed' END AS change_kind
FROM (
    SELECT *, 'name' AS column_name, old_name AS old_value, new_name AS new_value FROM change_log
    UNION ALL SELECT *, 'email', old_email, new_email FROM change_log
)
WHERE op = 'u' AND old_value IS DISTINCT FROM new_value
