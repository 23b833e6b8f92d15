WITH listed AS (
    SELECT record ->> 'IdWarehouse' AS store_id, record ->> 'WarehouseName' AS store_name, response_id, pos
    FROM response_records WHERE list_key = 'Warehouses' AND store_id <> ''
), last_snapshot AS (
    SELECT max(response_id) AS response_id FROM response_lists WHERE list_key = 'Warehouses'
), stores AS (
    SELECT doc_name AS store_id, title AS store_name, description AS store_description, is_deleted, false AS is_new
    FROM lookup_docs WHERE doctype = 'Store'
    UNION ALL
    SELECT store_id, store_name, concat(store_id, '|', store_name), NULL, true FROM listed
    WHERE store_id NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Store')
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY response_id, pos) = 1
)
SELECT store_id, store_name, store_description,
       CASE WHEN (SELECT response_id FROM last_snapshot) IS NULL THEN coalesce(is_deleted, false)
            ELSE store_id NOT IN (SELECT store_id FROM listed JOIN last_snapshot USING (response_id))
       END AS is_deleted,
       is_new
FROM stores
