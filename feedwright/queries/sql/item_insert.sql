SELECT id_item AS item_code, description AS item_name, false AS is_stock_item, true AS disabled,
       coalesce(nullif(warehouse, ''), 'Productos') AS item_group, stock_uom, sku, item_class, price_group,
       full_description, short_description
FROM new_items
