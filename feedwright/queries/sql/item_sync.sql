SELECT DISTINCT 'UOM' AS target, unit AS doc_name, '' AS detail, 'insert' AS change
FROM (SELECT upper(base_unit) AS unit FROM item_feed UNION SELECT 'INQT')
WHERE unit <> '' AND unit NOT IN (SELECT upper(d.doc_name) FROM lookup_docs d WHERE doctype = 'UOM')
UNION
SELECT 'Item Group', warehouse, '', 'insert' FROM item_feed
WHERE warehouse <> '' AND warehouse NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Item Group')
UNION
SELECT 'Price List', price_level || suffix, '', 'insert' FROM master_setups JOIN currencies ON price_level <> ''
WHERE master_name IN (SELECT master_name FROM item_feed)
  AND price_level || suffix NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Price List')
UNION
SELECT 'Item', id_item, '', 'insert' FROM new_items
UNION
SELECT 'UOM Conversion', id_item, 'INQT', 'insert' FROM new_items
UNION
SELECT 'UOM Conversion', id_item, upper(base_unit), 'insert' FROM new_items WHERE base_unit <> ''
UNION
SELECT 'Item Price', item_code, price_list, CASE WHEN price_name IS NULL THEN 'insert' ELSE 'update' END
FROM winning_offers LEFT JOIN item_prices USING (item_code, price_list)
WHERE price_list_rate IS DISTINCT FROM rate
