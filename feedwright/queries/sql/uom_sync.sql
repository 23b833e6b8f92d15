SELECT doc_name AS uom_name, false AS is_new FROM lookup_docs WHERE doctype = 'UOM'
UNION ALL
SELECT unit, true FROM (SELECT upper(base_unit) AS unit FROM item_feed UNION SELECT 'INQT')
WHERE unit <> '' AND unit NOT IN (SELECT upper(doc_name) FROM lookup_docs WHERE doctype = 'UOM')
