WITH added_items AS (
    SELECT min(run_date) AS added_on FROM item_feed
    WHERE id_item <> '' AND id_item NOT IN (SELECT item_code FROM item_master) GROUP BY id_item
), added_prices AS (
    SELECT min(run_date) AS added_on FROM price_offers ANTI JOIN item_prices USING (item_code, price_list)
    GROUP BY item_code, price_list
)
SELECT run_date,
       (SELECT count(*) FROM item_master) + (SELECT count(*) FROM added_items WHERE added_on <= run_date) AS item_rows,
       (SELECT count(*) FROM item_prices) + (SELECT count(*) FROM added_prices WHERE added_on <= run_date) AS price_rows
FROM (SELECT DISTINCT run_date FROM item_feed)
