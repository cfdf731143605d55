WITH distances AS (
    SELECT min(epoch_us(a.msg_ts) - epoch_us(u.msg_ts)) FILTER (u.msg_ts <= a.msg_ts) AS behind,
           min(epoch_us(u.msg_ts) - epoch_us(a.msg_ts)) FILTER (u.msg_ts > a.msg_ts) AS ahead
    FROM address_messages a
    LEFT JOIN user_messages u ON u.user_id = a.user_id
    GROUP BY a.seq
)
SELECT retention_minutes,
       attached_at_once,
       attached - attached_at_once AS attached_later,
       total - attached AS lost_count,
       attached / nullif(total, 0) AS attached_share
FROM (
    SELECT *, (SELECT count(*) FROM distances) AS total,
           (SELECT count(*) FROM distances WHERE behind < micros) AS attached_at_once,
           (SELECT count(*) FROM distances WHERE least(behind, ahead) < micros) AS attached
    FROM (
        SELECT retention_minutes, retention_minutes * 60000000::BIGINT AS micros
        FROM (VALUES (5), (15), (60), (240), (1440)) settings(retention_minutes)
    )
)
