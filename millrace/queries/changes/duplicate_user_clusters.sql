WITH RECURSIVE held AS (
    SELECT DISTINCT id, lower(trim(email, ' ')) AS email
    FROM (
        SELECT id, email FROM users_snapshot
        UNION ALL SELECT id, unnest([old_email, new_email]) FROM user_changes
    )
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM held a JOIN held b USING (email)
    WHERE contains(email, '@') AND email <> 'none@unknown.example'
), reached AS (
    SELECT id, id AS start FROM held
    UNION
    SELECT other, start FROM reached JOIN links USING (id) WHERE other > start
)
SELECT id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached
GROUP BY id
