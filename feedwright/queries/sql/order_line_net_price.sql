WITH lines AS (
    SELECT line_id, item_code, qty, customer_group,
           IF(default_price_list <> '', default_price_list,
              (SELECT title FROM lookup_docs WHERE doctype = 'Setting' AND doc_name = 'selling_price_list')) AS price_list
    FROM order_lines l LEFT JOIN customer_master c ON c.customer_number = nullif(l.customer_number, '')
), discounts AS (
    SELECT * FROM discount_levels WHERE id_level <> '' AND group_type <> ''
    QUALIFY row_number() OVER (PARTITION BY id_level, group_type ORDER BY level_key) = 1
)
SELECT line_id, l.price_list, price_list_rate AS list_rate, coalesce(d.discount_percentage, 0) AS discount_percentage,
       qty * price_list_rate * (1 - coalesce(d.discount_percentage, 0) / 100) AS net_amount
FROM lines l
LEFT JOIN current_rates r ON r.item_code = l.item_code AND r.price_list = nullif(l.price_list, '')
LEFT JOIN item_master m ON m.item_code = nullif(l.item_code, '')
LEFT JOIN discounts d ON id_level = customer_group AND group_type = item_class
