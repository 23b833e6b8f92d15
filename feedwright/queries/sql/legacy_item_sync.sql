SELECT item_code, item_name, coalesce(item_class, warehouse, 'Products') AS item_group, false AS is_stock_item,
       true AS disabled,
       coalesce((SELECT min(doc_name) FROM lookup_docs WHERE doctype = 'UOM' AND upper(doc_name) = upper(unit)),
                upper(unit), 'INQT') AS stock_uom,
       price_list, rate AS first_rate,
       CASE WHEN item_class IS NOT NULL THEN warehouse || ' - ' || company_abbr END AS default_warehouse,
       CASE WHEN attributes_optional THEN 0
            ELSE IF((record ->> 'Categoria') <> '' AND (record ->> 'DescCat') <> '', 1, 0)
               + IF((record ->> 'SubCategoria') <> '' AND (record ->> 'DescSubCat') <> '', 1, 0)
       END AS attribute_rows
FROM legacy_item_records
WHERE item_code <> '' AND item_code NOT IN (SELECT item_code FROM item_master)
QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY response_id, pos) = 1
