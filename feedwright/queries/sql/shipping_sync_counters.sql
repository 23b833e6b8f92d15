SELECT (SELECT count(*) FROM shipping_feed) AS total_items, (SELECT count(*) FROM shipping_errors) AS error_rows,
       coalesce(sum(streaks), 0)::BIGINT AS count_cust_upd, count(*) AS customers,
       coalesce(sum(len(shipping_methods)), 0)::BIGINT AS kept_rows
FROM last_streaks
