WITH named AS (
    SELECT *, customer_number || ':' || customer_name || '- Address ERP Sync' AS address_name,
           customer_number || ':' || contact_person || '- Contact ERP Sync' AS contact_name
    FROM new_customers
), details AS (
    SELECT 'Address' AS doctype, address_name AS doc_name, customer_number, address1 FROM named WHERE address1 <> ''
    UNION ALL SELECT 'Contact', contact_name, customer_number, contact_person FROM named WHERE contact_person <> ''
)
SELECT 'Item' AS doctype, item_code AS doc_name, item_group AS belongs_to, item_name AS content,
       coalesce(len(uoms), 0) + coalesce(len(item_attributes), 0) + coalesce(len(item_defaults), 0) AS child_rows
FROM item_master
UNION ALL SELECT 'Item Price', price_name, item_code, price_list, 0 FROM item_prices
UNION ALL SELECT 'Level', level_key, id_level, group_type, 0 FROM discount_levels
UNION ALL SELECT 'Customer', customer_number, customer_group, customer_name, coalesce(len(shipping_methods), 0)
FROM customer_master
UNION ALL SELECT 'Customer', customer_number, coalesce(nullif(customer_class, ''), 'All Customer Groups'),
       translate(customer_name, '<>', ''), 0
FROM named
UNION ALL SELECT *, 0 FROM details
UNION ALL SELECT 'Link', customer_number || '-' || doc_name, doc_name, customer_number, 0 FROM details
UNION ALL SELECT 'Contact Email', email_id || '-' || contact_name, contact_name, email_id, 0
FROM named WHERE contact_person <> '' AND email_id <> ''
UNION ALL SELECT 'Class Sync', parent_name, NULL, NULL, 0 FROM lookup_docs WHERE doctype = 'Class Sync'
UNION ALL SELECT 'Class Sync', doc_name, (SELECT min(d.id_level) FROM discount_levels d WHERE group_type = doc_name),
       replace(string_agg(DISTINCT sku, ' ' ORDER BY sku), ',', ' '), 0
FROM lookup_docs g JOIN item_master ON item_class = doc_name
WHERE doctype = 'Level Group' AND doc_name <> '' AND doc_name IN (SELECT group_type FROM discount_levels)
  AND NOT EXISTS (SELECT 1 FROM lookup_docs c WHERE c.doctype = 'Class Sync' AND c.parent_name = g.doc_name)
GROUP BY doc_name
