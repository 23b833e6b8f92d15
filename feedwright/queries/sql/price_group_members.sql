WITH members AS (
    SELECT master_name, coalesce(price_group, '') AS price_group, id_item, min(feed_seq) AS first_seq
    FROM (SELECT * FROM item_feed QUALIFY run_date = max(run_date) OVER (PARTITION BY master_name))
    WHERE id_item <> '' GROUP BY ALL
)
SELECT master_name, price_group, batch_no, list(id_item ORDER BY first_seq) AS item_codes, member_count
FROM (SELECT *, count(*) OVER (PARTITION BY master_name, price_group) AS member_count,
             ceil(row_number() OVER (PARTITION BY master_name, price_group ORDER BY first_seq) / 1000)::INT AS batch_no
      FROM members)
GROUP BY ALL
