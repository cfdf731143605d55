SELECT order_day, coalesce(status, 'unknown') AS status, count(*) AS order_count,
       count(*) - count(pieces) AS bad_quantities,
       coalesce(sum(pieces), 0)::BIGINT AS units,
       coalesce(sum(pieces * unit_price), 0) AS amount
FROM (
    SELECT status, unit_price,
           (min(msg_ts) OVER (PARTITION BY order_id))::DATE AS order_day,
           CASE WHEN regexp_full_match(quantity, '[+-]?\d+')
                THEN try_cast(quantity AS INT) END AS pieces
    FROM order_fields
    WHERE length(order_id) >= 3 AND unit_price >= 0
    QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
)
GROUP BY 1, 2
