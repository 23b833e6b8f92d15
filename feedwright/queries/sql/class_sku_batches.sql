WITH skus AS (
    SELECT DISTINCT doc_name AS class_id, sku
    FROM lookup_docs g JOIN item_master ON item_class = doc_name
    WHERE doctype = 'Level Group' AND doc_name <> '' AND sku IS NOT NULL
      AND doc_name IN (SELECT group_type FROM discount_levels)
      AND NOT EXISTS (SELECT 1 FROM lookup_docs c WHERE c.doctype = 'Class Sync' AND c.parent_name = g.doc_name)
)
SELECT class_id, batch_no, list(sku ORDER BY sku) AS skus
FROM (SELECT *, ceil(row_number() OVER (PARTITION BY class_id ORDER BY sku) / 100)::INT AS batch_no FROM skus)
GROUP BY ALL
