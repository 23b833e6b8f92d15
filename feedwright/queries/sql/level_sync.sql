SELECT level_key, id_level, group_type, level_name, currency, discount_percentage, 'keep' AS change
FROM discount_levels ANTI JOIN fed_levels USING (id_level, group_type)
UNION ALL
SELECT level_key, id_level, group_type, d.level_name, f.currency, f.discount_percentage, 'update'
FROM discount_levels d JOIN fed_levels f USING (id_level, group_type)
UNION ALL
SELECT id_level || group_type, id_level, group_type, level_name, currency, discount_percentage, 'insert'
FROM fed_levels ANTI JOIN discount_levels USING (id_level, group_type)
