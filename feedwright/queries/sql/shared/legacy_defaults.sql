-- The company defaults that the older item feed adds, and whether the item was known by then.
SELECT item_code, company, item_code || ':' || warehouse || ':' || company_abbr AS row_name,
       warehouse || ' - ' || company_abbr AS default_warehouse, price_list AS default_price_list, response_id, is_known
FROM (SELECT *, item_code IN (SELECT item_code FROM item_master)
                OR response_id > min(response_id) OVER (PARTITION BY item_code) AS is_known
      FROM legacy_item_records WHERE item_code <> ''
      QUALIFY row_number() OVER (PARTITION BY response_id, item_code ORDER BY pos) = 1)
ANTI JOIN (SELECT item_code, unnest(item_defaults).company AS company FROM item_master) USING (item_code, company)
WHERE warehouse IS NOT NULL AND (is_known OR item_class IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY item_code, company ORDER BY response_id) = 1
