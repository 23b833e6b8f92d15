SELECT item_group,
       CASE a.attr_name WHEN 'color' THEN 'SubCategoria' WHEN 'type' THEN 'Categoria' ELSE a.attr_name END AS attr_name,
       substring(sha1(lower(item_group || a.attr_value)), 16) AS code_id, min(a.attr_value) AS label,
       count(DISTINCT item_code) AS item_count,
       count(DISTINCT item_code) FILTER (WHERE NOT coalesce(disabled, false)) AS enabled_count
FROM (SELECT item_code, item_group, disabled, unnest(item_attributes) AS a FROM item_master)
WHERE a.parentfield = 'item_attributes' AND a.attr_name IS NOT NULL AND a.attr_value IS NOT NULL
  AND item_group IS NOT NULL
GROUP BY ALL
