SELECT customer_number, customer_number || ':' || customer_name || '- Address ERP Sync' AS address_name,
       'Shipping' AS address_type, address1 AS address_line1, address2 AS address_line2, fax, phone1 AS phone,
       zip_code AS pincode, city, state_name, coalesce(nullif(country, ''), company_country) AS country, email_id
FROM new_customers LEFT JOIN master_setups USING (master_name)
WHERE address1 <> ''
