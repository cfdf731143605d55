SELECT id::VARCHAR AS user_id, name, sha256(email) AS email, 'table' AS source_type
FROM users_snapshot
