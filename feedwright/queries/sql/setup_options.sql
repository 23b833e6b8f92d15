SELECT master_name,
       CASE list_key WHEN 'Warehouses' THEN 'stores' WHEN 'PriceLevels' THEN 'prices_levels'
                     WHEN 'Orders' THEN 'orders_ids' ELSE 'customers_class' END AS option_list,
       pos::INT AS idx,
       CASE list_key WHEN 'Warehouses' THEN concat(record ->> 'IdWarehouse', '|', record ->> 'WarehouseName')
                     WHEN 'PriceLevels' THEN coalesce(record ->> 'IdPriceLevel', '')
                     WHEN 'Orders' THEN concat(record ->> 'IdOrder', '|', record ->> 'OrderType')
                     ELSE concat(record ->> 'IdClass', '|', record ->> 'ClassDescription') END AS label
FROM response_records
WHERE response_id IN (SELECT max(response_id) FROM usable_responses WHERE endpoint = 'config' GROUP BY master_name)
