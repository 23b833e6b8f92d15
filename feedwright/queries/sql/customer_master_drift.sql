SELECT customer_number, regexp_replace(f.customer_name, '[<>]', '', 'g') AS feed_name,
       coalesce(nullif(customer_class, ''), 'All Customer Groups') AS feed_group,
       coalesce(on_hold = 'Yes' OR inactive = 'Yes', false) AS feed_disabled,
       feed_name <> coalesce(m.customer_name, '') AS name_differs,
       feed_group <> coalesce(customer_group, '') AS group_differs,
       feed_disabled <> coalesce(disabled, false) AS disabled_differs
FROM customer_master m JOIN customer_feed f USING (customer_number)
WHERE customer_number <> '' AND (name_differs OR group_differs OR disabled_differs)
  AND feed_seq IN (SELECT max(feed_seq) FROM customer_feed WHERE customer_name <> '' GROUP BY customer_number)
