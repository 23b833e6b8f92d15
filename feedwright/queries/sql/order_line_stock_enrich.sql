SELECT line_id, order_id, item_code, coalesce(l.quantity, s.quantity, 0) AS quantity,
       coalesce(l.quantity_dis, s.quantity_dis, 0) AS quantity_dis
FROM order_lines l LEFT JOIN latest_stock s USING (item_code)
