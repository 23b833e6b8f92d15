WITH customers AS (
    SELECT customer_number, customer_group, default_price_list FROM customer_master
    UNION ALL SELECT customer_number, coalesce(nullif(customer_class, ''), 'All Customer Groups'), NULL FROM new_customers
), items AS (
    SELECT item_code, item_class FROM item_master UNION ALL SELECT id_item, item_class FROM new_items
), rates AS (
    SELECT item_code, price_list, coalesce(rate, price_list_rate) AS rate
    FROM current_rates FULL JOIN winning_offers USING (item_code, price_list)
), synced_groups AS (
    SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group' AND is_sync
    UNION (SELECT customer_class FROM customer_feed EXCEPT SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group')
), fed AS (
    SELECT id_level, group_type, last(TRY_CAST(pct AS DOUBLE) ORDER BY response_id, pos) AS discount
    FROM (SELECT response_id, pos, request ->> 'IdLevel' AS asked, record ->> 'IdLevel' AS id_level,
                 record ->> 'Group' AS group_type, record ->> 'DiscountPercentage' AS pct
          FROM response_records WHERE list_key = 'Levels')
    WHERE asked <> '' AND asked IN (SELECT doc_name FROM synced_groups)
      AND regexp_full_match(pct, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(pct AS DOUBLE))
    GROUP BY ALL
), discounts AS (
    SELECT id_level, group_type, first(coalesce(discount, discount_percentage) ORDER BY level_key) AS discount
    FROM discount_levels FULL JOIN fed USING (id_level, group_type) WHERE id_level <> '' AND group_type <> '' GROUP BY ALL
), lines AS (
    SELECT l.*, c.customer_number IS NOT NULL AS customer_known, customer_group,
           IF(default_price_list <> '', default_price_list,
              (SELECT title FROM lookup_docs WHERE doctype = 'Setting' AND doc_name = 'selling_price_list')) AS price_list
    FROM order_lines l LEFT JOIN customers c ON c.customer_number = nullif(l.customer_number, '')
)
SELECT line_id, m.item_code IS NOT NULL AS item_known, customer_known, l.price_list, rate AS list_rate,
       coalesce(discount, 0) AS discount_percentage, qty * rate * (1 - coalesce(discount, 0) / 100) AS net_amount,
       coalesce(l.quantity, s.quantity, 0) AS quantity, coalesce(l.quantity_dis, s.quantity_dis, 0) AS quantity_dis
FROM lines l
LEFT JOIN rates r ON r.item_code = l.item_code AND r.price_list = nullif(l.price_list, '')
LEFT JOIN items m ON m.item_code = nullif(l.item_code, '')
LEFT JOIN discounts ON id_level = customer_group AND group_type = item_class
LEFT JOIN latest_stock s ON s.item_code = l.item_code
