WITH lines AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY order_id ORDER BY line_id) / 100)::INT AS batch_no
    FROM order_lines WHERE item_code <> ''
)
SELECT *, to_json({Items: list_transform(item_ids, lambda id: {Id: id}),
                   Warehouses: list_transform(warehouse_ids, lambda id: {Id: id})})::VARCHAR AS request_body
FROM (SELECT order_id, batch_no, list(item_code ORDER BY line_id) AS item_ids,
             (SELECT s.warehouse_ids FROM main_stores s) AS warehouse_ids
      FROM lines GROUP BY order_id, batch_no)
