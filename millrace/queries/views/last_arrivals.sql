-- What debouncing on the wall clock releases for one batch.
SELECT user_id, max(users) AS burst_size,
       arg_max_null(name, users) AS name, arg_max_null(email, users) AS email
FROM arrivals
WHERE kind = 'user'
GROUP BY user_id
