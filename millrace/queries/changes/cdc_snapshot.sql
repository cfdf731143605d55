SELECT id, 'r' AS op, 'mydb' AS source_db, 'users' AS source_table, '' AS source_file,
       0::BIGINT AS source_pos, 0 AS source_row, 0::BIGINT AS source_ts_ms,
       NULL::VARCHAR AS before_name, NULL::VARCHAR AS before_email,
       name AS after_name, email AS after_email
FROM users_snapshot
