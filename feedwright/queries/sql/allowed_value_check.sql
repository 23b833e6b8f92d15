SELECT 'schedule_day' AS rule_name, week_day AS bad_value, count(*) AS occurrences FROM schedule_entries
WHERE week_day NOT IN ('', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday') GROUP BY ALL
UNION ALL
SELECT 'customer_on_hold', on_hold, count(*) FROM customer_feed WHERE on_hold NOT IN ('', 'Yes', 'No') GROUP BY ALL
UNION ALL
SELECT 'customer_inactive', inactive, count(*) FROM customer_feed WHERE inactive NOT IN ('', 'Yes', 'No') GROUP BY ALL
