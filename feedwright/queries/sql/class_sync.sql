SELECT doc_name AS class_id, doc_name AS class_code, title,
       replace(string_agg(DISTINCT sku, ' ' ORDER BY sku), ',', ' ') AS sku_list,
       (SELECT min(d.id_level) FROM discount_levels d WHERE group_type = doc_name) AS id_level,
       sha1(doc_name) AS row_name
FROM lookup_docs g JOIN item_master ON item_class = doc_name
WHERE doctype = 'Level Group' AND doc_name <> '' AND doc_name IN (SELECT group_type FROM discount_levels)
  AND NOT EXISTS (SELECT 1 FROM lookup_docs c WHERE c.doctype = 'Class Sync' AND c.parent_name = g.doc_name)
GROUP BY doc_name, title
