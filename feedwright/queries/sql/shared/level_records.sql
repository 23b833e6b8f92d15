-- The level records that were requested for synced customer groups.
SELECT *, CASE WHEN regexp_full_match(pct, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(pct AS DOUBLE)) THEN TRY_CAST(pct AS DOUBLE) END AS discount,
       coalesce(id_level <> '' AND group_type <> '' AND discount IS NOT NULL, false) AS is_valid
FROM (SELECT response_id, pos, request ->> 'IdLevel' AS customer_group, record ->> 'IdLevel' AS id_level,
             record ->> 'Group' AS group_type, record ->> 'Level' AS level_name,
             record ->> 'Currency' AS currency, record ->> 'DiscountPercentage' AS pct
      FROM response_records WHERE list_key = 'Levels')
WHERE customer_group <> ''
  AND customer_group IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Customer Group' AND is_sync)
