WITH points(as_of_file) AS (
    VALUES ('binlog.000013'), ('binlog.000121'), ('binlog.000241')
), deciding AS (
    SELECT as_of_file, id, op <> 'd' AS present, new_name AS name, new_email AS email
    FROM points JOIN user_changes ON after_snapshot AND log_file < as_of_file
    QUALIFY seq = max(seq) OVER (PARTITION BY as_of_file, id)
    UNION ALL
    SELECT as_of_file, id, op <> 'c', old_name, old_email
    FROM points JOIN user_changes ON NOT after_snapshot AND log_file >= as_of_file
    QUALIFY seq = min(seq) OVER (PARTITION BY as_of_file, id)
)
SELECT as_of_file, id, name, email FROM deciding WHERE present
UNION ALL
SELECT *
FROM (SELECT unnest((SELECT list(as_of_file) FROM points)) AS as_of_file, * FROM users_snapshot)
ANTI JOIN deciding USING (as_of_file, id)
