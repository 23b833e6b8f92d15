SELECT endpoint, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
       count(*) FILTER (WHERE status_code IS NULL) AS no_connection,
       count(*) FILTER (WHERE status_code = 401) AS bad_credentials,
       count(*) FILTER (WHERE status_code = 405) AS bad_method,
       count(*) FILTER (WHERE status_code NOT IN (401, 405) AND body IS NULL) AS malformed,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(requested_at) > 3600000000) AS landed_late
FROM parsed_responses GROUP BY ALL
