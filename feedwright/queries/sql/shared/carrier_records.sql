-- The carrier records that name a method, numbered per method.
SELECT response_id, record, record ->> 'ShipmentMethod' AS shipment_method,
       row_number() OVER (PARTITION BY shipment_method ORDER BY response_id, pos) AS record_no
FROM response_records WHERE list_key = 'Conveyors' AND shipment_method <> ''
