SELECT g.change_day, g.id,
       CASE WHEN f.op = 'c' THEN 'c' WHEN l.op = 'd' THEN 'd' ELSE 'u' END AS op,
       f.old_name AS before_name, f.old_email AS before_email,
       l.new_name AS after_name, l.new_email AS after_email, g.change_count
FROM (
    SELECT changed_at::DATE AS change_day, id,
           min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS change_count
    FROM user_changes
    GROUP BY ALL
) g
JOIN user_changes f ON f.seq = g.first_seq
JOIN user_changes l ON l.seq = g.last_seq
WHERE (f.op = 'c') <> (l.op = 'd')
   OR f.old_name IS DISTINCT FROM l.new_name OR f.old_email IS DISTINCT FROM l.new_email
