SELECT item_code, item_name, coalesce(quantity, 0) AS quantity, coalesce(quantity_dis, 0) AS quantity_dis, checked_at
FROM item_master LEFT JOIN latest_stock USING (item_code)
