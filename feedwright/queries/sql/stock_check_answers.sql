SELECT response_id, idx, item_code, stock_records, quantity, quantity_dis FROM stock_answers
