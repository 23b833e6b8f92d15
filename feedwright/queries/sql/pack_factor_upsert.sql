WITH sizes AS (
    SELECT id_item AS item_code, mul_cant_n AS size, feed_seq, dense_rank() OVER (ORDER BY run_date, master_name) AS run_no
    FROM typed_item_feed WHERE id_item <> '' AND mul_cant_n IS NOT NULL
), stored AS (
    SELECT item_code, list_filter(uoms, lambda u: u.uom = 'INQT')[1].conversion_factor AS old_factor
    FROM item_master WHERE len(list_filter(uoms, lambda u: u.uom = 'INQT')) > 0
), creating_runs AS (
    SELECT item_code, min(run_no) AS creating_run FROM sizes ANTI JOIN stored USING (item_code)
    WHERE size > 1 GROUP BY item_code
)
SELECT item_code, old_factor, coalesce(last(size ORDER BY run_no, feed_seq), old_factor) AS conversion_factor,
       IF(conversion_factor IS DISTINCT FROM old_factor, 'update', 'keep') AS change
FROM stored LEFT JOIN sizes USING (item_code) GROUP BY item_code, old_factor
UNION ALL
SELECT item_code, NULL, last(size ORDER BY run_no, feed_seq), 'insert'
FROM creating_runs JOIN sizes USING (item_code) WHERE run_no > creating_run OR size > 1 GROUP BY item_code
