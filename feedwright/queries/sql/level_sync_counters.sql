WITH flagged AS (
    SELECT customer_group, is_valid,
           is_valid AND row_number() OVER (PARTITION BY is_valid, id_level, group_type ORDER BY response_id, pos) = 1
           AND NOT EXISTS (SELECT 1 FROM discount_levels d
                           WHERE d.id_level = r.id_level AND d.group_type = r.group_type) AS creates,
           is_valid AND row_number() OVER (PARTITION BY is_valid, group_type ORDER BY response_id, pos) = 1
           AND group_type NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Level Group') AS creates_group
    FROM level_records r
)
SELECT doc_name AS customer_group, count(is_valid) AS total_records,
       count(*) FILTER (WHERE NOT is_valid) AS count_invalid,
       count(*) FILTER (WHERE creates) AS count_created,
       count(*) FILTER (WHERE is_valid AND NOT creates) AS count_updated,
       count(*) FILTER (WHERE creates_group) AS count_group_created
FROM lookup_docs LEFT JOIN flagged f ON f.customer_group = doc_name
WHERE doctype = 'Customer Group' AND is_sync GROUP BY doc_name
