SELECT * EXCLUDE (uoms, item_attributes, item_defaults, modified),
       coalesce(list_transform(uoms, lambda e: {'uom': e.uom, 'conversion_factor': e.conversion_factor}), []) AS uoms,
       coalesce(list_transform(item_attributes, lambda e: {
           'parentfield': e.parentfield, 'attr_name': e.attr_name, 'attr_code': e.attr_code,
           'attr_value': e.attr_value, 'code_id': e.code_id}), []) AS item_attributes,
       coalesce(list_transform(item_defaults, lambda e: {
           'company': e.company, 'default_warehouse': e.default_warehouse,
           'default_price_list': e.default_price_list}), []) AS item_defaults
FROM item_master
UNION ALL
SELECT id_item, description, false, true, coalesce(nullif(warehouse, ''), 'Productos'), stock_uom, sku, item_class,
       price_group, full_description, short_description, NULL,
       [{'uom': 'INQT', 'conversion_factor': IF(mul_cant_n <> 0, mul_cant_n, 1)},
        {'uom': stock_uom, 'conversion_factor': 1::DOUBLE}][:IF(upper(stock_uom) = 'INQT', 1, 2)], [], []
FROM new_items
