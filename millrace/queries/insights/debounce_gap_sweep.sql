WITH marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY gap_minutes, user_id ORDER BY seq)
                       + to_minutes(gap_minutes) AS opens
    FROM (SELECT user_id, msg_ts, seq, unnest([1, 2, 5, 15, 60]) AS gap_minutes FROM entity_fields)
    WHERE user_id IS NOT NULL
), bursts AS (
    SELECT gap_minutes, user_id, count(*) AS size,
           (epoch_us(max(msg_ts) + to_minutes(gap_minutes)) - epoch_us(min(msg_ts))) / 1e6 AS hold
    FROM (
        SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY gap_minutes, user_id ORDER BY seq) AS burst
        FROM marked
    )
    GROUP BY gap_minutes, user_id, burst
)
SELECT gap_minutes, count(*) AS burst_count, sum(size - 1)::BIGINT AS suppressed_count,
       max(size) AS largest_burst, avg(hold) AS mean_hold_seconds, max(hold) AS max_hold_seconds,
       count(DISTINCT user_id) FILTER (hold > gap_minutes * 600) AS starved_users
FROM bursts
GROUP BY gap_minutes
