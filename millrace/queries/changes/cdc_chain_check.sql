SELECT log_file, log_pos, log_row, source_db, source_table, id, op,
       CASE WHEN op = 'c' AND p.op <> 'd' THEN 'missed_delete'
            WHEN op <> 'c' AND p.op = 'd' THEN 'missed_insert'
            WHEN op <> 'c' AND p.op <> 'd'
             AND (old_name IS DISTINCT FROM p.new_name OR old_email IS DISTINCT FROM p.new_email)
            THEN 'missed_update' END AS problem,
       p.log_file AS previous_file, p.log_pos AS previous_pos
FROM (
    SELECT *, lag(c) OVER (PARTITION BY source_db, source_table, id
                           ORDER BY log_file, log_pos, log_row) AS p
    FROM (SELECT DISTINCT * FROM change_log) c
)
WHERE problem IS NOT NULL
