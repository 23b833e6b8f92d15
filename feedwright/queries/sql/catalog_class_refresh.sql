WITH items AS (
    SELECT sku, item_class FROM item_master UNION ALL SELECT sku, item_class FROM new_items
), levels AS (
    SELECT group_type, min(id_level) AS id_level
    FROM (SELECT id_level, group_type FROM discount_levels UNION ALL SELECT id_level, group_type FROM fed_levels)
    GROUP BY group_type
), level_groups AS (
    SELECT class_id, max(title) AS title
    FROM (SELECT doc_name AS class_id, title FROM lookup_docs WHERE doctype = 'Level Group'
          UNION ALL SELECT group_type, NULL FROM fed_levels)
    GROUP BY class_id
)
SELECT class_id, title, count(*) AS item_count,
       replace(string_agg(DISTINCT sku, ' ' ORDER BY sku), ',', ' ') AS sku_list, id_level
FROM level_groups JOIN levels ON group_type = class_id JOIN items ON item_class = class_id
WHERE class_id <> '' AND NOT EXISTS (SELECT 1 FROM lookup_docs WHERE doctype = 'Class Sync' AND parent_name = class_id)
GROUP BY class_id, title, id_level
