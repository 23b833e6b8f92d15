WITH listed AS (
    SELECT *, record ->> 'IdItem' AS item_code FROM page_records WHERE feed = 'items' AND item_code <> ''
), priced AS (
    SELECT item_code, price_level || suffix AS price_list, run_date, master_name, seq,
           record ->> (CASE currency WHEN 'COP' THEN 'Price' WHEN 'USD' THEN 'PriceUSD' ELSE 'PriceEU' END) AS price
    FROM listed JOIN master_setups USING (master_name) JOIN currencies ON price_level <> ''
), winners AS (
    SELECT item_code, price_list, first(TRY_CAST(price AS DOUBLE) ORDER BY run_date DESC, master_name DESC, seq) AS rate
    FROM priced
    WHERE regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(price AS DOUBLE))
    GROUP BY ALL
)
SELECT f.item_code, coalesce(w.price_list, '') AS price_list, IF(m.item_code IS NULL, first_name, m.item_name) AS item_name,
       m.item_code IS NULL AS item_is_new, rate AS price_list_rate,
       rate IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM item_prices p WHERE p.item_code = w.item_code AND p.price_list = w.price_list) AS price_is_new
FROM (SELECT item_code, first(record ->> 'Description' ORDER BY seq) AS first_name FROM listed GROUP BY ALL) f
LEFT JOIN item_master m ON m.item_code = f.item_code
LEFT JOIN winners w ON w.item_code = f.item_code
