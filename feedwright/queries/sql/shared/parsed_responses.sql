-- Each response once. A body or request that is not a JSON object is null.
SELECT *,
       CASE WHEN json_valid(response_body) AND regexp_matches(response_body, '^\s*\{')
            THEN response_body END AS body,
       CASE WHEN json_valid(request_body) AND regexp_matches(request_body, '^\s*\{')
            THEN request_body END AS request
FROM (SELECT *, count(*) AS deliveries FROM erp_responses GROUP BY ALL)
