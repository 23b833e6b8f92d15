SELECT DISTINCT customer_class AS customer_group_name, 'All Customer Groups' AS parent_customer_group,
       'All Customer Groups' AS old_parent, true AS is_sync
FROM customer_feed
WHERE customer_class <> ''
  AND customer_class NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group')
