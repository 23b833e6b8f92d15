WITH nightly AS (
    SELECT item_code, price_list, run_date, first(rate ORDER BY master_name DESC, feed_seq) AS rate
    FROM price_offers GROUP BY ALL
), versions AS (
    SELECT * FROM nightly
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY item_code, price_list ORDER BY run_date)
)
SELECT item_code, price_list, run_date AS valid_from, lead(run_date) OVER life AS valid_to, rate AS price_list_rate,
       lag(rate) OVER life AS previous_rate, (row_number() OVER life)::INT AS version_no
FROM versions WINDOW life AS (PARTITION BY item_code, price_list ORDER BY run_date)
