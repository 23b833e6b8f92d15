WITH nightly AS (
    SELECT * FROM price_offers
    QUALIFY row_number() OVER (PARTITION BY item_code, price_list, run_date ORDER BY master_name DESC, feed_seq) = 1
)
SELECT line_id, nullif(default_price_list, '') AS price_list, rate AS feed_rate, run_date AS price_date
FROM order_lines l
LEFT JOIN customer_master c ON c.customer_number = nullif(l.customer_number, '')
LEFT JOIN nightly o ON o.item_code = l.item_code AND o.price_list = default_price_list
                   AND epoch(run_date) <= epoch(ordered_at)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY run_date DESC) = 1
