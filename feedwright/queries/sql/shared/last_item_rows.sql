-- The last feed row of each item.
SELECT * FROM item_feed WHERE id_item <> ''
QUALIFY row_number() OVER (PARTITION BY id_item ORDER BY feed_seq DESC) = 1
