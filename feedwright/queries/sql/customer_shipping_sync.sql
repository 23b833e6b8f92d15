SELECT customer_number, coalesce(s.shipping_methods, m.shipping_methods, []) AS shipping_methods,
       coalesce(streaks, 0) AS streaks
FROM customer_master m LEFT JOIN last_streaks s USING (customer_number)
