WITH winners AS (
    SELECT item_code, price_list, first(rate ORDER BY response_id DESC, pos) AS rate,
           first(item_name ORDER BY response_id, pos) AS first_name
    FROM legacy_item_records WHERE item_code <> '' AND rate IS NOT NULL GROUP BY ALL
)
SELECT item_code || ':' || price_list AS price_name, item_code, price_list, first_name AS item_name,
       NULL::DOUBLE AS old_rate, rate AS price_list_rate, 'insert' AS change
FROM winners ANTI JOIN item_prices USING (item_code, price_list)
UNION ALL
SELECT price_name, item_code, price_list, item_name, price_list_rate, rate, 'update'
FROM winners JOIN item_prices USING (item_code, price_list) WHERE price_list_rate IS DISTINCT FROM rate
