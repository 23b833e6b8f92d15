SELECT item_code, response_id, checked_at, quantity, quantity_dis FROM latest_stock
