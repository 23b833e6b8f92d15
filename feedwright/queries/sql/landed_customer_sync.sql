WITH everyone AS (
    SELECT customer_number, customer_name, false AS is_new, shipping_methods AS stored_methods FROM customer_master
    UNION ALL
    SELECT number, translate(first(name ORDER BY seq), '<>', ''), true, NULL
    FROM (SELECT seq, record ->> 'CustomerNumber' AS number, record ->> 'CustomerName' AS name
          FROM page_records WHERE feed = 'customers')
    WHERE number <> '' AND name <> '' AND number NOT IN (SELECT customer_number FROM customer_master)
    GROUP BY number
), valid AS (
    SELECT *, row_number() OVER (ORDER BY seq) - row_number() OVER (PARTITION BY number ORDER BY seq) AS streak
    FROM (SELECT run_date, master_name, seq, record ->> 'CustomerNumber' AS number, record ->> 'ShippingMethods' AS method
          FROM page_records WHERE feed = 'shipping')
    WHERE number <> '' AND number IN (SELECT customer_number FROM everyone)
      AND method <> '' AND method IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Shipping Type')
), lists AS (
    SELECT number, list(method ORDER BY seq) AS methods FROM valid GROUP BY number, run_date, master_name, streak
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY max(seq) DESC) = 1
)
SELECT customer_number, customer_name, is_new, coalesce(methods, stored_methods, []) AS shipping_methods
FROM everyone LEFT JOIN lists ON number = customer_number
