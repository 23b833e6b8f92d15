SELECT coalesce(price_name, item_code || ':' || price_list) AS price_name, item_code, price_list,
       coalesce(rate, price_list_rate) AS price_list_rate, run_date AS synced_on
FROM item_prices FULL JOIN winning_offers USING (item_code, price_list)
