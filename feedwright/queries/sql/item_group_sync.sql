SELECT DISTINCT warehouse AS item_group_name, false AS is_group, 'All Item Groups' AS parent_item_group
FROM item_feed
WHERE warehouse <> '' AND warehouse NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Item Group')
