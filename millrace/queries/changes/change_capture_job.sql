SELECT id, 'r' AS op, '' AS log_file, 0::BIGINT AS log_pos, 0 AS log_row, 0::BIGINT AS source_ts_ms,
       NULL AS before_name, NULL AS before_email, name AS after_name, email AS after_email
FROM users_snapshot
UNION ALL
SELECT id, op, log_file, log_pos, log_row, epoch_ms(changed_at),
       old_name, old_email, new_name, new_email
FROM user_changes
WHERE after_snapshot
