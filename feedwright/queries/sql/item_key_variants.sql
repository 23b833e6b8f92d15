SELECT spelling, upper(trim(spelling, ' ')) AS folded_key,
       count(*) OVER (PARTITION BY upper(trim(spelling, ' '))) AS spellings,
       count(*) FILTER (WHERE NOT from_master) AS feed_rows, bool_or(from_master) AS is_stored
FROM (SELECT id_item AS spelling, false AS from_master FROM item_feed UNION ALL SELECT item_code, true FROM item_master)
WHERE spelling <> '' GROUP BY spelling
QUALIFY spellings > 1
