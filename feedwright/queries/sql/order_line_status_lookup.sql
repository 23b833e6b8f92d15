SELECT line_id, order_id, line_number, confirm_status, title AS status_title, color AS status_color,
       doc_name IS NOT NULL AS is_known
FROM order_lines LEFT JOIN lookup_docs ON doctype = 'Confirm Status' AND doc_name = nullif(confirm_status, '')
