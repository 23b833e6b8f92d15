SELECT id_level, group_type, currency, discount_percentage, last_response_id,
       NOT EXISTS (SELECT 1 FROM discount_levels d WHERE d.id_level = f.id_level AND d.group_type = f.group_type) AS is_new,
       record_count
FROM fed_levels f
