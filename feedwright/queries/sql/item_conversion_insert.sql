SELECT id_item AS item_code, 'INQT' AS uom, id_item || ':INQT' AS row_name,
       CASE WHEN mul_cant_n <> 0 THEN mul_cant_n ELSE 1 END AS conversion_factor
FROM new_items
UNION ALL
SELECT id_item, stock_uom, id_item || ':' || stock_uom, 1 FROM new_items WHERE upper(base_unit) NOT IN ('', 'INQT')
