SELECT id_level || group_type AS level_key, id_level, group_type, coalesce(record_count, 0) AS fed_records,
       coalesce(stored_rows, 0) AS stored_rows, count(*) OVER (PARTITION BY id_level || group_type) AS pairs
FROM fed_levels
FULL JOIN (SELECT id_level, group_type, count(*) AS stored_rows FROM discount_levels
           WHERE id_level <> '' AND group_type <> '' GROUP BY ALL) USING (id_level, group_type)
QUALIFY pairs > 1
