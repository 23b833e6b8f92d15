SELECT id_item AS item_code, feed_seq AS first_seq, description AS item_name,
       coalesce(nullif(warehouse, ''), 'Productos') AS item_group, sku, item_class,
       (SELECT count(*) FROM item_feed f WHERE f.id_item = n.id_item) AS feed_rows
FROM new_items n
