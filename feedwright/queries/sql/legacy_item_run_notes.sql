WITH responses AS (
    SELECT response_id, price_list, count(*) AS count_items, count(*) - count(DISTINCT item_code) AS item_duplicate,
           count(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS item_price_zero
    FROM legacy_item_records GROUP BY ALL
), listed AS (
    SELECT response_id, item_code, price_list, first(rate ORDER BY rate IS NULL, pos) AS first_rate,
           item_code IN (SELECT item_code FROM item_master)
           OR response_id > min(response_id) OVER (PARTITION BY item_code) AS is_known
    FROM legacy_item_records WHERE item_code <> '' GROUP BY response_id, item_code, price_list
), row_states AS (
    -- Follow every single price row through the responses.
    SELECT response_id, is_known, first_rate, price_name IS NOT NULL OR row_number() OVER life > 1 AS existed,
           coalesce(lag(first_rate) OVER life, price_list_rate) AS rate_before
    FROM listed LEFT JOIN item_prices USING (item_code, price_list) WHERE first_rate IS NOT NULL
    WINDOW life AS (PARTITION BY item_code, price_list, price_name ORDER BY response_id)
), counters AS (
    SELECT response_id, count_items, item_duplicate,
           (SELECT count(*) FROM listed l WHERE l.response_id = r.response_id AND NOT is_known) AS item_add,
           item_price_zero,
           price_list NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Price List')
           AND response_id = min(response_id) OVER (PARTITION BY price_list) AS is_price_list_new,
           (SELECT count(*) FROM row_states s WHERE s.response_id = r.response_id AND is_known AND existed
            AND rate_before IS DISTINCT FROM first_rate) AS item_price_update,
           (SELECT count(*) FROM row_states s
            WHERE s.response_id = r.response_id AND is_known AND NOT existed) AS insert_item_price,
           (SELECT count(*) FROM legacy_defaults d WHERE d.response_id = r.response_id AND is_known) AS defaults_added
    FROM responses r
)
SELECT * EXCLUDE (defaults_added),
       to_json({is_sync: true, is_price_list_new: is_price_list_new, count_items: count_items,
                item_duplicate: item_duplicate, item_add: item_add, item_price_add: item_add,
                item_price_zero: item_price_zero, item_price_update: item_price_update,
                insert_item_price: insert_item_price, insert_default_item_price: defaults_added})::VARCHAR AS note
FROM counters
