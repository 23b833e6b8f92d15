-- Every list that belongs to a usable response's endpoint.
SELECT response_id, master_name, request, list_key, CAST(json_extract(body, list_key) AS JSON[]) AS entries
FROM usable_responses
JOIN (VALUES ('stock', 'Items'), ('levels', 'Levels'), ('conveyors', 'Conveyors'),
             ('legacy_items', 'Articulos'), ('legacy_customers', 'Customers'), ('config', 'Warehouses'),
             ('config', 'PriceLevels'), ('config', 'Orders'), ('config', 'CustomerClass')
     ) AS k(endpoint, list_key) USING (endpoint)
WHERE json_type(body, list_key) = 'ARRAY'
