WITH RECURSIVE tree AS (
    SELECT doc_name, parent_name,
           (SELECT count(*) FROM item_master WHERE item_group = doc_name AND item_group <> '') AS items
    FROM lookup_docs WHERE doctype = 'Item Group'
), walk AS (
    SELECT doc_name AS start, items, doc_name AS reached, parent_name, [doc_name] AS path FROM tree
    UNION ALL
    SELECT start, w.items, t.doc_name, t.parent_name, list_append(path, t.doc_name)
    FROM walk w JOIN tree t ON t.doc_name = w.parent_name
    WHERE t.doc_name <> '' AND NOT list_contains(path, t.doc_name)
)
SELECT doc_name AS item_group,
       (SELECT len(path) - 1 FROM walk WHERE start = doc_name AND reached = 'All Item Groups')::INT AS tree_depth,
       EXISTS (SELECT 1 FROM walk w WHERE start = doc_name AND w.parent_name = start AND start <> '') AS in_cycle,
       items AS direct_items,
       (SELECT sum(w.items) FROM walk w WHERE reached = doc_name)::BIGINT AS total_items
FROM tree
