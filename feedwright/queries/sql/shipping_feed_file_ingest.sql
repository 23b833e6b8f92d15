SELECT seq AS record_no, run_date, master_name, page_id, record ->> 'CustomerNumber' AS customer_number,
       record ->> 'ShippingMethods' AS shipping_method
FROM page_records WHERE feed = 'shipping'
