SELECT customer_number, customer_number || ':' || contact_person || '- Contact ERP Sync' AS contact_name,
       contact_person AS first_name, email_id, nullif(email_id, '') || '-' || contact_name AS email_row_name
FROM new_customers WHERE contact_person <> ''
