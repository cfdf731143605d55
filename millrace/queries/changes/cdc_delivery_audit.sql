WITH placed AS (
    SELECT *, dense_rank() OVER (ORDER BY log_file, log_pos, log_row) AS place
    FROM change_events
    WHERE log_file IS NOT NULL AND log_pos IS NOT NULL AND log_row IS NOT NULL
)
SELECT id, count(*) AS delivery_count, count(*) - count(DISTINCT place) AS repeat_count,
       count(*) FILTER (stale) AS stale_count, count(DISTINCT msg_partition) AS partition_count,
       arg_max(stale, seq) AS ends_stale
FROM (
    SELECT *, EXISTS (FROM placed e
                      WHERE e.id = d.id AND e.seq < d.seq AND e.place > d.place) AS stale
    FROM placed d
)
GROUP BY id
