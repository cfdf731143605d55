SELECT id::VARCHAR AS msg_key,
       row_number() OVER (PARTITION BY id ORDER BY log_file, log_pos, log_row) AS sequence_no,
       arg_min(msg_value, seq) AS msg_value
FROM change_events
WHERE log_file IS NOT NULL AND log_pos IS NOT NULL AND log_row IS NOT NULL
GROUP BY id, log_file, log_pos, log_row
