-- The rate in force for each item and list.
SELECT item_code, price_list, price_list_rate FROM item_prices WHERE price_list_rate IS NOT NULL AND item_code <> ''
QUALIFY row_number() OVER (PARTITION BY item_code, price_list ORDER BY valid_from DESC NULLS LAST, price_name) = 1
