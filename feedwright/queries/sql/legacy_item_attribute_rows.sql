SELECT item_code, attr_name, item_code || ':' || attr_name AS row_name,
       record ->> attr_name AS attr_code, record ->> value_field AS attr_value
FROM (SELECT * FROM legacy_item_records
      WHERE item_code <> '' AND item_code NOT IN (SELECT item_code FROM item_master)
      QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY response_id, pos) = 1)
JOIN (VALUES ('Categoria', 'DescCat'), ('SubCategoria', 'DescSubCat')) AS a(attr_name, value_field)
  ON attributes_optional IS NOT TRUE
WHERE attr_code <> '' AND attr_value <> ''
