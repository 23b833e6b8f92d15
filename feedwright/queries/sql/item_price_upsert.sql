SELECT price_name, item_code, price_list, item_name, item_description,
       coalesce(rate, p.price_list_rate) AS price_list_rate, valid_from,
       CASE WHEN rate IS NULL OR rate = p.price_list_rate THEN 'keep' ELSE 'update' END AS change
FROM item_prices p LEFT JOIN winning_offers USING (item_code, price_list)
UNION ALL
SELECT item_code || ':' || price_list, item_code, price_list, o.description, o.description, w.rate, o.run_date, 'insert'
FROM price_offers o JOIN winning_offers w USING (item_code, price_list) ANTI JOIN item_prices USING (item_code, price_list)
QUALIFY row_number() OVER (PARTITION BY item_code, price_list ORDER BY o.feed_seq) = 1
