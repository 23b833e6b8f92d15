SELECT item_code,
       IF(feed_seq IS NULL, m.full_description, f.full_description) AS full_description,
       IF(feed_seq IS NULL, m.short_description, f.short_description) AS short_description,
       feed_seq IS NOT NULL AND (m.full_description IS DISTINCT FROM f.full_description
                                 OR m.short_description IS DISTINCT FROM f.short_description) AS changed
FROM item_master m LEFT JOIN last_item_rows f ON id_item = item_code
