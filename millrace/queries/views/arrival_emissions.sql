-- What enrichment on the wall clock emits for one batch: on every message, and one timer per user.
SELECT user_id, kind AS cause, addresses AS address_count FROM arrivals WHERE users > 0
UNION ALL
SELECT user_id, 'timer', max(addresses) FROM arrivals WHERE users > 0 GROUP BY user_id
