SELECT rule_name, key_1, key_2, count(*) AS occurrences
FROM (SELECT 'item_hub_sync_id' AS rule_name, hub_sync_id AS key_1, '' AS key_2 FROM item_master
      UNION ALL SELECT 'item_unit', item_code, unnest(uoms).uom FROM item_master
      UNION ALL SELECT 'item_price', item_code, price_list FROM item_prices
      UNION ALL SELECT 'discount_level', id_level, group_type FROM discount_levels
      UNION ALL SELECT 'schedule_day', doc_name, week_day FROM schedule_entries)
WHERE key_1 <> '' AND (key_2 <> '' OR rule_name = 'item_hub_sync_id')
GROUP BY ALL HAVING count(*) > 1
