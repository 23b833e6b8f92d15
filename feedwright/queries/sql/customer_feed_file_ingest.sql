SELECT run_date, master_name, row_number() OVER (PARTITION BY run_date, master_name ORDER BY seq) AS record_no, page_id,
       record ->> 'CustomerNumber' AS customer_number, record ->> 'CustomerName' AS customer_name,
       record ->> 'CustomerClass' AS customer_class, record ->> 'Hold' AS on_hold, record ->> 'Inactive' AS inactive,
       record ->> 'Email' AS email, record ->> 'Address1' AS address1, record ->> 'Address2' AS address2,
       record ->> 'Fax' AS fax, record ->> 'Phone1' AS phone1, record ->> 'Zip' AS zip_code, record ->> 'City' AS city,
       record ->> 'Country' AS country, record ->> 'State' AS state_name, record ->> 'ContactPerson' AS contact_person
FROM page_records WHERE feed = 'customers'
