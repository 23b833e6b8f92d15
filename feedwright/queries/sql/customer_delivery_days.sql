SELECT customer_number, week_day, list(DISTINCT doc_name ORDER BY doc_name) AS methods,
       max(delivery_time) AS latest_delivery_time
FROM (SELECT customer_number, unnest(shipping_methods) AS doc_name FROM customer_master)
JOIN schedule_entries USING (doc_name)
WHERE doc_name <> '' AND enabled
  AND week_day IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')
GROUP BY ALL
