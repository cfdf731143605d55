SELECT *, (sum(insert_count - delete_count)
           OVER (PARTITION BY source_db, source_table ORDER BY change_day))::BIGINT
          AS running_growth
FROM (
    SELECT source_db, source_table, change_day,
           count(*) FILTER (op = 'c') AS insert_count,
           count(*) FILTER (op = 'u') AS update_count,
           count(*) FILTER (op = 'd') AS delete_count,
           count(DISTINCT id) AS changed_ids, max(statement_size) AS largest_statement
    FROM (
        SELECT *, count(*) OVER (PARTITION BY source_db, source_table, change_day,
                                              log_file, log_pos) AS statement_size
        FROM (SELECT DISTINCT *, changed_at::DATE AS change_day FROM change_log)
    )
    GROUP BY ALL
)
