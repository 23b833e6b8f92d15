WITH fed AS (
    SELECT 'item' AS key_set, nullif(id_item, '') AS value FROM item_feed
    UNION ALL SELECT 'unit', nullif(upper(base_unit), '') FROM item_feed
    UNION ALL SELECT 'unit', 'INQT'
    UNION ALL SELECT 'item_group', nullif(warehouse, '') FROM item_feed
    UNION ALL SELECT 'customer', nullif(customer_number, '') FROM customer_feed
    UNION ALL SELECT 'customer_group', nullif(customer_class, '') FROM customer_feed
), stored AS (
    SELECT 'item' AS key_set, item_code AS value FROM item_master
    UNION SELECT 'unit', upper(doc_name) FROM lookup_docs WHERE doctype = 'UOM'
    UNION SELECT 'item_group', doc_name FROM lookup_docs WHERE doctype = 'Item Group'
    UNION SELECT 'customer', customer_number FROM customer_master
    UNION SELECT 'customer_group', doc_name FROM lookup_docs WHERE doctype = 'Customer Group'
)
SELECT k.key_set, count(f.key_set) AS total_values,
       count(f.key_set) - count(DISTINCT f.value) - (count(f.key_set) > count(f.value))::INT AS count_repeat,
       (count(f.key_set) > count(f.value))::BIGINT AS count_blank,
       count(DISTINCT s.value) AS existing_keys, count(DISTINCT f.value) - count(DISTINCT s.value) AS new_keys
FROM (VALUES ('item'), ('unit'), ('item_group'), ('customer'), ('customer_group')) AS k(key_set)
LEFT JOIN fed f ON f.key_set = k.key_set
LEFT JOIN stored s ON s.key_set = f.key_set AND s.value = f.value
GROUP BY k.key_set
