-- Each customer's last stretch of valid shipping rows, and how many stretches they have.
SELECT customer_number, list(shipping_method ORDER BY feed_seq) AS shipping_methods, min(feed_seq) AS first_seq,
       max(feed_seq) AS last_seq, count(*) OVER (PARTITION BY customer_number) AS streaks
FROM (SELECT *, row_number() OVER (ORDER BY feed_seq)
                - row_number() OVER (PARTITION BY customer_number ORDER BY feed_seq) AS island
      FROM checked_shipping WHERE has_customer AND has_method)
GROUP BY customer_number, island
QUALIFY island = max(island) OVER (PARTITION BY customer_number)
