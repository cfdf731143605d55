SELECT order_id, published_at, status, quantity, price,
       place - lag(place, 1, 0) OVER (PARTITION BY order_id ORDER BY place) AS burst_size
FROM (
    SELECT *, msg_ts + INTERVAL 300 SECOND AS published_at, row_number() OVER in_order AS place
    FROM order_fields
    WHERE order_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY seq)
    QUALIFY coalesce(lead(msg_ts) OVER in_order > published_at, true)
)
