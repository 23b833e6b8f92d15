-- Each requested item of each usable stock check, with the sums of its records.
SELECT a.response_id, a.requested_at, a.idx::INT AS idx, a.item_code, count(r.item_code) AS stock_records,
       coalesce(sum(r.quantity), 0) AS quantity, coalesce(sum(r.quantity_dis), 0) AS quantity_dis
FROM (SELECT response_id, requested_at, unnest(json_extract(request, '$.Items[*]')) ->> 'Id' AS item_code,
             generate_subscripts(json_extract(request, '$.Items[*]'), 1) AS idx
      FROM usable_responses WHERE endpoint = 'stock') a
LEFT JOIN stock_records r ON r.response_id = a.response_id AND r.item_code = a.item_code AND r.item_code <> ''
GROUP BY ALL
