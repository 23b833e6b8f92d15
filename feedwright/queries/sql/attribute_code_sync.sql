SELECT item_code, idx::INT AS idx,
       CASE a.attr_name WHEN 'color' THEN 'SubCategoria' WHEN 'type' THEN 'Categoria' ELSE a.attr_name END AS attr_name,
       a.attr_value AS attr_value,
       CASE WHEN a.parentfield = 'item_attributes' THEN substring(sha1(lower(item_group || a.attr_value)), 16)
            ELSE a.code_id END AS code_id
FROM (SELECT item_code, item_group, unnest(item_attributes) AS a, generate_subscripts(item_attributes, 1) AS idx
      FROM item_master)
