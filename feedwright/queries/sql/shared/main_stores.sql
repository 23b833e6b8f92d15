-- The main stores of the active setups, as one list.
SELECT coalesce(list(split_part(store_main, '|', 1) ORDER BY master_name), []) AS warehouse_ids
FROM master_setups WHERE is_active AND split_part(store_main, '|', 1) <> ''
