-- What the valid level records say about each pair.
SELECT id_level, group_type, first(level_name ORDER BY response_id, pos) AS level_name,
       last(currency ORDER BY response_id, pos) AS currency,
       last(discount ORDER BY response_id, pos) AS discount_percentage,
       max(response_id) AS last_response_id, count(*) AS record_count
FROM level_records WHERE is_valid GROUP BY ALL
