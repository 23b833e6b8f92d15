-- The item feed with its numeric texts as numbers, null where they are none.
SELECT *,
       CASE WHEN regexp_full_match(mul_cant, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(mul_cant AS DOUBLE)) THEN TRY_CAST(mul_cant AS DOUBLE) END AS mul_cant_n,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS price_n,
       CASE WHEN regexp_full_match(price_usd, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(price_usd AS DOUBLE)) THEN TRY_CAST(price_usd AS DOUBLE) END AS price_usd_n,
       CASE WHEN regexp_full_match(price_eu, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(price_eu AS DOUBLE)) THEN TRY_CAST(price_eu AS DOUBLE) END AS price_eu_n
FROM item_feed
