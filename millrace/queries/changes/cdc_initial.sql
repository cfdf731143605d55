SELECT id, op, source_db, source_table, log_file AS source_file, log_pos AS source_pos,
       log_row AS source_row, epoch_ms(changed_at) AS source_ts_ms,
       old_name AS before_name, old_email AS before_email,
       new_name AS after_name, new_email AS after_email
FROM user_changes
WHERE after_snapshot
UNION ALL
SELECT id, 'r', 'mydb', 'users', '', 0, 0, 0, NULL, NULL, name, email FROM users_snapshot
