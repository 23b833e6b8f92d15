SELECT *, to_json({Items: list_transform(item_ids, lambda id: {Id: id}),
                   Warehouses: list_transform(warehouse_ids, lambda id: {Id: id})})::VARCHAR AS request_body
FROM (SELECT order_id, list(item_code ORDER BY line_id) AS item_ids,
             (SELECT s.warehouse_ids FROM main_stores s) AS warehouse_ids
      FROM order_lines WHERE item_code <> '' GROUP BY order_id)
