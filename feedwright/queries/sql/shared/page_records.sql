-- Every record of every readable page, numbered through its feed in page order.
SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_date, master_name, page_no, page_id, pos) AS seq
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS record, generate_subscripts(entries, 1) AS pos
      FROM (SELECT feed, run_date, master_name, page_no, page_id, CAST(json_extract(body, list_key) AS JSON[]) AS entries
            FROM (SELECT DISTINCT feed, run_date, master_name, page_no, page_id,
                         CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
                  FROM feed_pages)
            JOIN (VALUES ('items', 'ItemsInfo'), ('customers', 'CustomersInfo'), ('shipping', 'Customers')
                 ) AS k(feed, list_key) USING (feed)
            WHERE json_type(body, list_key) = 'ARRAY'))
