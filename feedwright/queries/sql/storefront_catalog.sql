SELECT item_code, price_list, item_name, item_group, price_list_rate,
       coalesce(list_filter(uoms, lambda u: u.uom = 'INQT')[1].conversion_factor, 1) AS pack_factor,
       coalesce(quantity, 0) AS quantity
FROM item_master JOIN current_rates USING (item_code) LEFT JOIN latest_stock USING (item_code)
WHERE NOT coalesce(disabled, false)
