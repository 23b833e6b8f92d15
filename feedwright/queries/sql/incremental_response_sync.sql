WITH calls AS (
    SELECT response_id, IF(epoch(min(landed_at)) < epoch(TIMESTAMP '2025-03-08'), 1, 2) AS call_no
    FROM erp_responses GROUP BY response_id
)
SELECT 'Level' AS target, id_level AS doc_name, group_type AS detail, last(discount ORDER BY response_id, pos) AS amount,
       NULL::BOOLEAN AS flag, min(call_no) AS first_call
FROM level_records JOIN calls USING (response_id) WHERE is_valid GROUP BY id_level, group_type
UNION ALL
SELECT 'Item Price', item_code, price_list, first(rate ORDER BY response_id DESC, pos), NULL, min(call_no)
FROM legacy_item_records JOIN calls USING (response_id) WHERE item_code <> '' AND rate IS NOT NULL
GROUP BY item_code, price_list
UNION ALL
SELECT 'Schedule', shipment_method, week_day, NULL,
       last(record ->> week_day ORDER BY record_no) IS NOT DISTINCT FROM '1', min(call_no)
FROM (SELECT *, unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS week_day
      FROM carrier_records JOIN calls USING (response_id))
GROUP BY shipment_method, week_day
UNION ALL
SELECT 'Store', record ->> 'IdWarehouse' AS store_id, '', NULL,
       max(response_id) < (SELECT max(response_id) FROM response_lists WHERE list_key = 'Warehouses'), min(call_no)
FROM response_records JOIN calls USING (response_id) WHERE list_key = 'Warehouses' AND store_id <> '' GROUP BY store_id
UNION ALL
SELECT 'Customer', customer_number, '', NULL,
       first(coalesce('Yes' IN (record ->> 'Hold', record ->> 'Inactive'), false) ORDER BY response_id, pos), min(call_no)
FROM legacy_customer_records JOIN calls USING (response_id)
WHERE customer_number <> '' AND customer_name <> '' AND customer_number NOT IN (SELECT customer_number FROM customer_master)
GROUP BY customer_number
