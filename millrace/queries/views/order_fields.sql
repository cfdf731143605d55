-- Order messages with their parsed fields, the price as a number, and their rank in message order.
SELECT *,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(price AS DOUBLE) END AS unit_price,
       row_number() OVER (ORDER BY msg_ts, topic, msg_partition, msg_offset) AS seq
FROM (
    SELECT topic, msg_partition, msg_offset, msg_ts,
           texts[list_position(names, 'order_id')] AS order_id,
           texts[list_position(names, 'customer_id')] AS customer_id,
           texts[list_position(names, 'product_id')] AS product_id,
           texts[list_position(names, 'quantity')] AS quantity,
           texts[list_position(names, 'price')] AS price,
           texts[list_position(names, 'status')] AS status
    FROM payloads
    WHERE origin = 'order_messages'
)
