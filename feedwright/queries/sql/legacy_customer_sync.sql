SELECT customer_number, response_id, regexp_replace(r.customer_name, '[<>]', '', 'g') AS customer_name,
       coalesce('Yes' IN (record ->> 'Hold', record ->> 'Inactive'), false) AS disabled,
       coalesce(r.customer_class, 'All Customer Groups') AS customer_group,
       r.customer_class IS NOT NULL
       AND r.customer_class NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group') AS group_is_new,
       nullif(record ->> 'Address1', '') AS address_line1,
       CASE WHEN address_line1 IS NOT NULL
            THEN coalesce(nullif(record ->> 'Country', ''), company_country) END AS address_country,
       nullif(record ->> 'ContactPerson', '') AS contact_first_name
FROM legacy_customer_records r LEFT JOIN master_setups USING (master_name)
WHERE customer_number <> '' AND r.customer_name <> ''
  AND customer_number NOT IN (SELECT customer_number FROM customer_master)
QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY response_id, pos) = 1
