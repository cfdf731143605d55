SELECT CASE WHEN contains(email, '@') THEN lower(trim(string_split(email, '@')[-1], ' '))
            ELSE '' END AS email_domain,
       sum(step)::BIGINT AS user_count
FROM (
    SELECT email, 1 AS step FROM users_snapshot
    UNION ALL SELECT old_email, -1 FROM user_changes WHERE after_snapshot AND op IN ('u', 'd')
    UNION ALL SELECT new_email, 1 FROM user_changes WHERE after_snapshot AND op IN ('c', 'u')
)
GROUP BY email_domain
HAVING user_count <> 0
