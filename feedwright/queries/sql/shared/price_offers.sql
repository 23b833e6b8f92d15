-- Every numeric price of the item feed, with the list that it is offered to.
SELECT id_item AS item_code, price_level || suffix AS price_list, run_date, master_name, feed_seq, description,
       CASE currency WHEN 'COP' THEN price_n WHEN 'USD' THEN price_usd_n ELSE price_eu_n END AS rate
FROM typed_item_feed JOIN master_setups USING (master_name) JOIN currencies ON price_level <> ''
WHERE id_item <> '' AND rate IS NOT NULL
