WITH started AS (
    SELECT id_item, run_date, master_name, coalesce(price_group, '') AS fed_group,
           min(feed_seq) OVER (PARTITION BY run_date, master_name, coalesce(price_group, '')) AS group_start
    FROM item_feed
), final AS (
    SELECT id_item, last(fed_group ORDER BY run_date, master_name, group_start) AS fed_group
    FROM started WHERE id_item <> '' GROUP BY id_item
)
SELECT item_code, m.price_group AS old_price_group, coalesce(fed_group, m.price_group) AS price_group,
       coalesce(fed_group, m.price_group) IS DISTINCT FROM m.price_group AS changed
FROM item_master m LEFT JOIN final ON id_item = item_code
