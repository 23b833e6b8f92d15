-- The responses that were neither lost nor refused and hold a JSON object.
SELECT * FROM parsed_responses WHERE status_code NOT IN (401, 405) AND body IS NOT NULL
