SELECT id, after_name AS name, after_email AS email, log_file, log_pos, log_row
FROM change_events
QUALIFY op <> 'd' AND 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY log_file DESC NULLS LAST, log_pos DESC NULLS LAST, log_row DESC NULLS LAST,
             topic DESC, msg_partition DESC, msg_offset DESC
)
