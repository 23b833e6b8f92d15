-- The older item feed's records whose setup is complete.
SELECT r.*, company, company_abbr, attributes_optional, price_level || ' - ' || company_abbr AS price_list,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS amount,
       CASE WHEN amount = 0 THEN 1 ELSE amount END AS rate
FROM (SELECT response_id, pos, master_name, record, coalesce(record ->> 'IdArticulo', '') AS item_code,
             record ->> 'Desc_Articulo' AS item_name, nullif(record ->> 'UndBase', '') AS unit,
             nullif(record ->> 'Bodega', '') AS warehouse, nullif(record ->> 'Clase', '') AS item_class,
             record ->> 'Precio' AS price
      FROM response_records WHERE list_key = 'Articulos') r
JOIN master_setups USING (master_name)
WHERE company <> '' AND company_abbr <> '' AND price_level <> ''
