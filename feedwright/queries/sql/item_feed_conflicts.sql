SELECT run_date, master_name, id_item, count(*) AS row_count, min(feed_seq) AS first_seq, max(feed_seq) AS last_seq,
       list_filter([IF(count(DISTINCT coalesce(base_unit, '')) > 1, 'base_unit', NULL),
                    IF(count(DISTINCT coalesce(description, '')) > 1, 'description', NULL),
                    IF(count(DISTINCT [mul_cant_n]) > 1, 'mul_cant', NULL),
                    IF(count(DISTINCT [price_n]) > 1, 'price', NULL),
                    IF(count(DISTINCT coalesce(price_group, '')) > 1, 'price_group', NULL),
                    IF(count(DISTINCT coalesce(warehouse, '')) > 1, 'warehouse', NULL)],
                   lambda name: name IS NOT NULL) AS conflicts
FROM typed_item_feed WHERE id_item <> '' GROUP BY run_date, master_name, id_item HAVING count(*) > 1
