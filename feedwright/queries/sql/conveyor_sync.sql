WITH flags AS (
    SELECT shipment_method, record_no, record,
           unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS week_day,
           unnest(range(7)) AS day_no
    FROM carrier_records
), days AS (
    SELECT shipment_method, week_day, day_no, list(coalesce(record ->> week_day, '') ORDER BY record_no) AS history
    FROM flags GROUP BY ALL
), types AS (
    SELECT doc_name AS shipment_method, conveyor, coalesce(len(weekly_schedule), 0) AS stored_entries
    FROM lookup_docs WHERE doctype = 'Shipping Type'
    UNION ALL
    SELECT shipment_method, record ->> 'Conveyor', 0 FROM carrier_records
    WHERE record_no = 1 AND shipment_method NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Shipping Type')
), entries AS (
    SELECT doc_name AS shipment_method, idx, s.week_day, coalesce(history[-1] = '1', enabled) AS enabled,
           delivery_time, cut_off, list_contains(history, '0') AS is_reset
    FROM schedule_entries s LEFT JOIN days d ON d.shipment_method = doc_name AND d.week_day = s.week_day
    UNION ALL
    SELECT shipment_method, stored_entries + row_number() OVER (PARTITION BY shipment_method ORDER BY day_no),
           week_day, history[-1] = '1', '23:59:59', NULL, list_contains(history[2:], '0')
    FROM days d JOIN types USING (shipment_method)
    WHERE NOT EXISTS (SELECT 1 FROM schedule_entries s WHERE doc_name = shipment_method AND s.week_day = d.week_day)
)
SELECT shipment_method, idx::INT AS idx, conveyor, week_day, enabled,
       IF(is_reset, '23:59:59', delivery_time) AS delivery_time, IF(is_reset, 0, cut_off) AS cut_off
FROM entries JOIN types USING (shipment_method)
