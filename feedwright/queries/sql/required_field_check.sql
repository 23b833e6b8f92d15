SELECT 'setup_store_main' AS rule_name, master_name AS doc_name, 0 AS idx
FROM master_setups WHERE coalesce(store_main, '') = ''
UNION ALL
SELECT 'schedule_day', doc_name, idx FROM schedule_entries WHERE coalesce(week_day, '') = ''
UNION ALL
SELECT 'schedule_enabled', doc_name, idx FROM schedule_entries WHERE enabled IS NULL
UNION ALL
SELECT 'customer_shipping_method', customer_number, idx::INT
FROM (SELECT customer_number, unnest(shipping_methods) AS entry, generate_subscripts(shipping_methods, 1) AS idx
      FROM customer_master)
WHERE coalesce(entry, '') = ''
