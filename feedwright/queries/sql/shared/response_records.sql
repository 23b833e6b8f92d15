-- Every record of every usable response, with its position from 1.
SELECT response_id, master_name, request, list_key, unnest(entries) AS record,
       generate_subscripts(entries, 1) AS pos
FROM response_lists
