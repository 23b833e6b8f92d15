SELECT feed_seq, master_name, run_date, customer_number, customer_name,
       CASE WHEN coalesce(customer_number, '') = '' THEN 'blank_number'
            WHEN customer_number IN (SELECT customer_number FROM customer_master) THEN NULL
            WHEN coalesce(customer_name, '') = '' THEN 'blank_name'
            WHEN feed_seq NOT IN (SELECT feed_seq FROM new_customers) THEN 'repeat' END AS reason
FROM customer_feed
WHERE coalesce(customer_number, '') = ''
   OR (customer_number NOT IN (SELECT customer_number FROM customer_master)
       AND feed_seq NOT IN (SELECT feed_seq FROM new_customers))
