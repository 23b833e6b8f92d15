SELECT item_code, IF(feed_seq IS NULL, m.full_description, f.full_description) AS full_description,
       IF(feed_seq IS NULL, m.short_description, f.short_description) AS short_description, feed_seq AS source_seq
FROM item_master m LEFT JOIN last_item_rows f ON id_item = item_code
