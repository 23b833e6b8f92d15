WITH needs AS (
    SELECT master_name, price_level || suffix AS price_list, currency
    FROM master_setups JOIN currencies ON price_level <> ''
    UNION ALL
    SELECT master_name, price_level || ' - ' || company_abbr, company_currency
    FROM master_setups WHERE price_level <> '' AND company <> '' AND company_abbr <> ''
)
SELECT price_list, first(IF(doc_name IS NULL, n.currency, d.currency) ORDER BY master_name) AS currency,
       bool_and(doc_name IS NULL) AS is_new, count(DISTINCT master_name) AS setups
FROM needs n LEFT JOIN lookup_docs d ON doctype = 'Price List' AND doc_name = price_list
GROUP BY price_list
