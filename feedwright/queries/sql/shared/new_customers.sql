-- The first named feed row of each customer that is not stored.
SELECT *,
       CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
            THEN email ELSE '' END AS email_id
FROM customer_feed
WHERE customer_number <> '' AND customer_name <> ''
  AND customer_number NOT IN (SELECT customer_number FROM customer_master)
QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY feed_seq) = 1
