WITH listed AS (
    SELECT id_item FROM item_feed JOIN master_setups USING (master_name) WHERE is_active
    QUALIFY run_date = max(run_date) OVER (PARTITION BY master_name)
)
SELECT item_code, disabled,
       (SELECT max(run_date) FROM item_feed WHERE id_item = nullif(item_code, '')) AS last_seen,
       (SELECT count(*) FROM item_prices p WHERE p.item_code = nullif(m.item_code, '')) AS price_rows
FROM item_master m WHERE item_code NOT IN (SELECT id_item FROM listed WHERE id_item <> '')
