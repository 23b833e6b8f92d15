WITH laid_out AS (
    SELECT *, first(item_class) OVER (PARTITION BY response_id ORDER BY pos) IS NOT NULL AS is_classed
    FROM legacy_item_records
), named AS (
    SELECT 'Item Group' AS doctype, IF(is_classed, item_class, warehouse) AS doc_name, doc_name AS title,
           'All Item Groups' AS parent_name, NULL AS company, response_id, pos
    FROM laid_out
    UNION ALL
    SELECT 'Warehouse', split_part(warehouse, ' - ', 1) || ' - ' || company_abbr, split_part(warehouse, ' - ', 1),
           'All Warehouses - ' || company_abbr, company, response_id, pos
    FROM laid_out WHERE is_classed AND warehouse IS NOT NULL
)
SELECT doctype, doc_name, title, parent_name, company
FROM named ANTI JOIN lookup_docs USING (doctype, doc_name) WHERE doc_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doctype, doc_name ORDER BY response_id, pos) = 1
