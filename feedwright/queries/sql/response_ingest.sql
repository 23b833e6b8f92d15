SELECT response_id, endpoint, deliveries,
       CASE WHEN status_code IS NULL THEN 'no_connection' WHEN status_code = 401 THEN 'bad_credentials'
            WHEN status_code = 405 THEN 'bad_method' WHEN body IS NULL THEN 'malformed'
            WHEN records IS NULL THEN 'no_list' ELSE 'ok' END AS outcome,
       coalesce(records, 0)::BIGINT AS record_count
FROM parsed_responses
LEFT JOIN (SELECT response_id, sum(len(entries)) AS records FROM response_lists GROUP BY ALL) USING (response_id)
