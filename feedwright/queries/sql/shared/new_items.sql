-- The first feed row of each item that is not stored, with the unit that the item gets.
SELECT f.*,
       CASE WHEN coalesce(base_unit, '') = '' THEN 'INQT'
            ELSE coalesce((SELECT min(doc_name) FROM lookup_docs
                           WHERE doctype = 'UOM' AND upper(doc_name) = upper(base_unit)), upper(base_unit))
       END AS stock_uom
FROM typed_item_feed f
WHERE id_item <> '' AND id_item NOT IN (SELECT item_code FROM item_master)
  AND feed_seq IN (SELECT min(feed_seq) FROM item_feed GROUP BY id_item)
