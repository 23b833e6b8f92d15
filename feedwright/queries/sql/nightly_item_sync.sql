WITH runs AS (
    SELECT run_date, master_name, price_level, row_number() OVER (ORDER BY run_date, master_name) AS run_no,
           count(*) AS count_items, count(*) - count(DISTINCT coalesce(id_item, '')) AS item_duplicate
    FROM item_feed JOIN master_setups USING (master_name) WHERE is_active
    GROUP BY run_date, master_name, price_level
), added_items AS (
    SELECT min(run_no) AS run_no FROM item_feed JOIN runs USING (run_date, master_name)
    WHERE id_item <> '' AND id_item NOT IN (SELECT item_code FROM item_master) GROUP BY id_item
), added_lists AS (
    SELECT min(run_no) AS run_no FROM runs JOIN currencies ON price_level <> ''
    WHERE price_level || suffix NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Price List')
    GROUP BY price_level || suffix
), run_offers AS (
    SELECT item_code, price_list, run_no, first(rate ORDER BY feed_seq) AS rate
    FROM price_offers JOIN runs USING (run_date, master_name) GROUP BY ALL
), row_states AS (
    -- Follow every single price row through the runs.
    SELECT run_no, rate, price_name IS NOT NULL OR row_number() OVER life > 1 AS existed,
           coalesce(lag(rate) OVER life, price_list_rate) AS rate_before
    FROM run_offers LEFT JOIN item_prices USING (item_code, price_list)
    WINDOW life AS (PARTITION BY item_code, price_list, price_name ORDER BY run_no)
)
SELECT run_date, master_name, count_items, item_duplicate,
       (SELECT count(*) FROM added_items a WHERE a.run_no = r.run_no) AS item_add,
       (SELECT count(*) FROM added_items a WHERE a.run_no = r.run_no) AS item_price_add,
       (SELECT count(*) FROM added_lists a WHERE a.run_no = r.run_no) AS price_lists_created,
       (SELECT count(*) FROM row_states s WHERE s.run_no = r.run_no AND NOT existed) AS price_rows_added,
       (SELECT count(*) FROM row_states s
        WHERE s.run_no = r.run_no AND existed AND rate_before IS DISTINCT FROM rate) AS item_price_update
FROM runs r
