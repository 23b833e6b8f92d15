-- The shipping feed, with whether each row's customer and method exist.
SELECT *,
       coalesce(nullif(customer_number, '') IN (SELECT customer_number FROM customer_master), false) AS has_customer,
       coalesce(nullif(shipping_method, '') IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Shipping Type'),
                false) AS has_method
FROM shipping_feed
