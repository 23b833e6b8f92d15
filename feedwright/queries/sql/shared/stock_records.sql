-- The records of the stock checks. A figure that is no number counts 0.
SELECT response_id, item_code,
       coalesce(CASE WHEN regexp_full_match(q, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(q AS DOUBLE)) THEN TRY_CAST(q AS DOUBLE) END, 0) AS quantity,
       coalesce(CASE WHEN regexp_full_match(d, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(d AS DOUBLE)) THEN TRY_CAST(d AS DOUBLE) END, 0) AS quantity_dis
FROM (SELECT response_id, record ->> 'IdItem' AS item_code, record ->> 'Quantity' AS q,
             record ->> 'QuantityDis' AS d
      FROM response_records WHERE list_key = 'Items')
