WITH active AS (
    SELECT *, list_filter([split_part(store_main, '|', 1)], lambda id: id <> '') AS main_ids,
           list_filter(list_concat(main_ids, store_secondary), lambda id: id <> '') AS all_ids
    FROM master_setups WHERE is_active
)
SELECT master_name, 'items' AS request_kind, '' AS customer_group, main_ids AS warehouse_ids,
       to_json({PriceLevel: price_level, Warehouses: list_transform(main_ids, lambda id: {Id: id})})::VARCHAR AS request_body
FROM active
UNION ALL
SELECT master_name, 'legacy_items', '', all_ids,
       to_json({Lista_Precio: price_level, Bodegas: list_transform(all_ids, lambda id: {Id: id}), compania: company})::VARCHAR
FROM active
UNION ALL
SELECT master_name, 'legacy_customers', '', [], to_json({compania: company})::VARCHAR FROM active
UNION ALL
SELECT master_name, 'levels', doc_name, [], to_json({IdLevel: doc_name})::VARCHAR
FROM active JOIN lookup_docs ON doctype = 'Customer Group' AND is_sync
