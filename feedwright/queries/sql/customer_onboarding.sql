WITH customers AS (
    SELECT customer_number, false AS is_new, shipping_methods FROM customer_master
    UNION ALL SELECT customer_number, true, NULL FROM new_customers
), islands AS (
    SELECT *, row_number() OVER (ORDER BY feed_seq)
              - row_number() OVER (PARTITION BY customer_number ORDER BY feed_seq) AS island
    FROM shipping_feed
    WHERE nullif(customer_number, '') IN (SELECT customer_number FROM customers)
      AND nullif(shipping_method, '') IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Shipping Type'
                                          UNION SELECT shipment_method FROM carrier_records)
), replacements AS (
    SELECT customer_number, list(shipping_method ORDER BY feed_seq) AS methods
    FROM islands GROUP BY customer_number, island
    QUALIFY island = max(island) OVER (PARTITION BY customer_number)
)
SELECT customer_number, is_new, coalesce(methods, shipping_methods, []) AS shipping_methods,
       methods IS NOT NULL AS replaced
FROM customers LEFT JOIN replacements USING (customer_number)
