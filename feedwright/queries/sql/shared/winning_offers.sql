-- The offer that sets the rate of each item and list.
SELECT * FROM price_offers
QUALIFY row_number() OVER (
    PARTITION BY item_code, price_list ORDER BY run_date DESC, master_name DESC, feed_seq) = 1
