SELECT customer_number, 'Customer' AS doctype, regexp_replace(customer_name, '[<>]', '', 'g') AS label,
       feed_seq AS source_seq
FROM new_customers
UNION ALL SELECT customer_number, 'Address', address1, feed_seq FROM new_customers WHERE address1 <> ''
UNION ALL SELECT customer_number, 'Contact', contact_person, feed_seq FROM new_customers WHERE contact_person <> ''
