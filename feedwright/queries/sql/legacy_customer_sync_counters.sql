WITH flagged AS (
    SELECT *,
           customer_number <> '' AND customer_number NOT IN (SELECT customer_number FROM customer_master)
           AND coalesce(response_id <= min(response_id) FILTER (WHERE customer_name <> '')
                                       OVER (PARTITION BY customer_number), true) AS is_new,
           response_id = min(response_id) OVER (PARTITION BY customer_class)
           AND customer_class NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group') AS adds_group
    FROM legacy_customer_records
)
SELECT response_id, count(*) AS customer_total,
       count(DISTINCT customer_number) FILTER (WHERE is_new) AS customer_new,
       count(DISTINCT customer_number) FILTER (WHERE is_new AND customer_name <> '') AS customer_add,
       count(*) - count(DISTINCT customer_number) AS customer_repeat,
       count(*) FILTER (WHERE is_new AND customer_name = '') + bool_or(customer_number = '')::INT AS customer_invalid,
       count(DISTINCT customer_class) FILTER (WHERE adds_group) AS customer_group_add
FROM flagged GROUP BY ALL
