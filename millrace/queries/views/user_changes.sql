-- The distinct changes of the users table, ranked in log order.
SELECT *,
       row_number() OVER (ORDER BY log_file, log_pos, log_row) AS seq,
       (log_file, log_pos) > ('binlog.000060', 504000000) AS after_snapshot
FROM (SELECT DISTINCT * FROM change_log WHERE source_db = 'mydb' AND source_table = 'users')
