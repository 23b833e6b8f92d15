SELECT message_no, len(texts)::INT AS error_count,
       CASE WHEN len(texts) = 1 THEN texts[1]
            ELSE array_to_string(texts[:-2], ', ') || ' and ' || texts[-1] END AS message
FROM (SELECT ceil(error_no / 100)::INT AS message_no, list(error_text ORDER BY error_no) AS texts
      FROM shipping_errors GROUP BY ALL)
