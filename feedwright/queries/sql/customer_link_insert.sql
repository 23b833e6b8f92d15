SELECT customer_number AS link_name, parenttype, customer_number || '-' || parent_name AS row_name,
       'Customer' AS link_doctype, customer_number AS link_title, parent_name, 'links' AS parentfield
FROM (SELECT customer_number, 'Address' AS parenttype,
             customer_number || ':' || customer_name || '- Address ERP Sync' AS parent_name
      FROM new_customers WHERE address1 <> ''
      UNION ALL
      SELECT customer_number, 'Contact', customer_number || ':' || contact_person || '- Contact ERP Sync'
      FROM new_customers WHERE contact_person <> '')
