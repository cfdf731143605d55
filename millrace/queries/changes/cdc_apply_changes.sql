SELECT * FROM current_users
