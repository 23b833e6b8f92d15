SELECT * FROM (
    SELECT item_code, unnest(['item_name', 'item_group', 'stock_uom', 'sku', 'item_class']) AS field_name,
           unnest([item_name, item_group, stock_uom, m.sku, m.item_class]) AS stored_value,
           unnest([description, warehouse, base_unit, f.sku, f.item_class]) AS feed_value
    FROM item_master m JOIN last_item_rows f ON id_item = item_code)
WHERE feed_value <> '' AND stored_value IS DISTINCT FROM feed_value
  AND (field_name <> 'stock_uom' OR upper(stored_value) IS DISTINCT FROM upper(feed_value))
