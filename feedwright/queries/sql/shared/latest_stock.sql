-- Each item's answer from the last check that asked for it.
SELECT item_code, response_id, requested_at AS checked_at, quantity, quantity_dis
FROM stock_answers WHERE item_code <> ''
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY response_id DESC) = 1
