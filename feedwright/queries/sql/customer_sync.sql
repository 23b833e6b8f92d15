SELECT customer_number, regexp_replace(customer_name, '[<>]', '', 'g') AS customer_name,
       coalesce(on_hold = 'Yes' OR inactive = 'Yes', false) AS disabled,
       coalesce(nullif(customer_class, ''), 'All Customer Groups') AS customer_group,
       'All Territories' AS territory, 'CC' AS type_id,
       coalesce(address1, '') <> '' AS has_address, coalesce(contact_person, '') <> '' AS has_contact
FROM new_customers
