SELECT customer_number,
       IF(default_price_list <> '', default_price_list,
          (SELECT title FROM lookup_docs WHERE doctype = 'Setting' AND doc_name = 'selling_price_list')) AS price_list,
       coalesce(default_price_list, '') <> '' AS is_own
FROM customer_master
