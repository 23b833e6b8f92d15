WITH links AS (
    SELECT 'line_status' AS rule_name, 'Confirm Status' AS doctype, confirm_status AS doc_name FROM order_lines
    UNION ALL SELECT 'line_shipping_type', 'Shipping Type', shipping_type FROM order_lines
    UNION ALL SELECT 'line_item', 'stored item', item_code FROM order_lines
    UNION ALL SELECT 'line_customer', 'stored customer', customer_number FROM order_lines
    UNION ALL SELECT 'customer_method', 'Shipping Type', unnest(shipping_methods) FROM customer_master
    UNION ALL SELECT 'setup_store', 'Store', unnest(store_secondary) FROM master_setups
    UNION ALL SELECT 'price_item', 'stored item', item_code FROM item_prices
    UNION ALL SELECT 'item_group', 'Item Group', item_group FROM item_master
), targets AS (
    SELECT doctype, doc_name FROM lookup_docs
    UNION ALL SELECT 'stored item', item_code FROM item_master
    UNION ALL SELECT 'stored customer', customer_number FROM customer_master
)
SELECT rule_name, doc_name AS missing_value, count(*) AS occurrences
FROM links ANTI JOIN targets USING (doctype, doc_name) WHERE doc_name <> '' GROUP BY ALL
