-- Every distinct change of the log, as a decoded event describes it.
SELECT DISTINCT source_db, source_table, log_file, log_pos, log_row, op, id,
       old_name AS before_name, old_email AS before_email,
       new_name AS after_name, new_email AS after_email, epoch_ms(changed_at) AS source_ts_ms
FROM change_log
