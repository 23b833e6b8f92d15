SELECT id_item AS item_code, 'Categoria' AS attr_name, id_item || ':Categoria' AS row_name,
       categoria AS attr_code, desc_cat AS attr_value
FROM new_items WHERE categoria <> '' AND desc_cat <> ''
UNION ALL
SELECT id_item, 'SubCategoria', id_item || ':SubCategoria', sub_categoria, desc_sub_cat
FROM new_items WHERE sub_categoria <> '' AND desc_sub_cat <> ''
