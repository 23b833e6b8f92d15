WITH nights AS (
    SELECT master_name, run_date, lag(run_date) OVER (PARTITION BY master_name ORDER BY run_date) AS previous_date
    FROM item_feed GROUP BY master_name, run_date QUALIFY previous_date IS NOT NULL
), items AS (
    SELECT * EXCLUDE (run_date), run_date AS night FROM typed_item_feed WHERE id_item <> ''
    QUALIFY row_number() OVER (PARTITION BY master_name, run_date, id_item ORDER BY feed_seq) = 1
), later AS (
    SELECT * FROM nights JOIN items USING (master_name) WHERE night = run_date
), earlier AS (
    SELECT * FROM nights JOIN items USING (master_name) WHERE night = previous_date
)
SELECT master_name, run_date, id_item, previous_date,
       CASE WHEN b.night IS NULL THEN 'added' WHEN a.night IS NULL THEN 'removed' ELSE 'changed' END AS change,
       list_filter([IF(coalesce(a.base_unit, '') <> coalesce(b.base_unit, ''), 'base_unit', NULL),
                    IF(coalesce(a.description, '') <> coalesce(b.description, ''), 'description', NULL),
                    IF(a.mul_cant_n IS DISTINCT FROM b.mul_cant_n, 'mul_cant', NULL),
                    IF(a.price_n IS DISTINCT FROM b.price_n, 'price', NULL),
                    IF(a.price_eu_n IS DISTINCT FROM b.price_eu_n, 'price_eu', NULL),
                    IF(coalesce(a.price_group, '') <> coalesce(b.price_group, ''), 'price_group', NULL),
                    IF(a.price_usd_n IS DISTINCT FROM b.price_usd_n, 'price_usd', NULL),
                    IF(coalesce(a.warehouse, '') <> coalesce(b.warehouse, ''), 'warehouse', NULL)],
                   lambda name: name IS NOT NULL AND a.night > b.night) AS changed_fields
FROM later a FULL JOIN earlier b USING (master_name, run_date, previous_date, id_item)
WHERE change <> 'changed' OR len(changed_fields) > 0
