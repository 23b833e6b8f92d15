-- The older customer feed's records.
SELECT response_id, pos, master_name, record, coalesce(record ->> 'CustomerNumber', '') AS customer_number,
       coalesce(record ->> 'CustomerName', '') AS customer_name,
       nullif(record ->> 'CustomerClass', '') AS customer_class
FROM response_records WHERE list_key = 'Customers'
