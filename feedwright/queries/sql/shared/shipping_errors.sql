-- The invalid shipping rows, numbered in feed order.
SELECT feed_seq, row_number() OVER (ORDER BY feed_seq) AS error_no,
       CASE WHEN has_method THEN 'unknown_customer' WHEN has_customer THEN 'unknown_method'
            ELSE 'unknown_both' END AS reason,
       concat(customer_number, ':', shipping_method) AS error_text
FROM checked_shipping WHERE NOT (has_customer AND has_method)
