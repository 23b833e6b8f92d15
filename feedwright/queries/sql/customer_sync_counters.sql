WITH numbered AS (
    SELECT run_date, master_name, dense_rank() OVER (ORDER BY run_date, master_name) AS run_no, customer_class,
           coalesce(customer_number, '') AS number, coalesce(customer_name, '') <> '' AS is_named
    FROM customer_feed
), flagged AS (
    SELECT *,
           number <> '' AND number NOT IN (SELECT customer_number FROM customer_master)
           AND coalesce(run_no <= min(run_no) FILTER (WHERE is_named) OVER (PARTITION BY number), true) AS is_new,
           customer_class <> '' AND run_no = min(run_no) OVER (PARTITION BY customer_class)
           AND customer_class NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group') AS adds_group
    FROM numbered
)
SELECT run_date, master_name, count(*) AS customer_total,
       count(DISTINCT number) FILTER (WHERE is_new) AS customer_new,
       count(DISTINCT number) FILTER (WHERE is_new AND is_named) AS customer_add,
       count(*) - count(DISTINCT number) AS customer_repeat,
       count(*) FILTER (WHERE is_new AND NOT is_named) + bool_or(number = '')::INT AS customer_invalid,
       count(DISTINCT customer_class) FILTER (WHERE adds_group) AS customer_group_add
FROM flagged GROUP BY ALL
