WITH pending AS (SELECT * FROM sync_logs WHERE NOT coalesce(is_complete, false))
SELECT job_kind, count(log_id) > 0 AS has_pending, count(log_id) AS pending_runs,
       first(log_id ORDER BY sync_date NULLS LAST, log_id) AS blocking_log_id,
       (SELECT max(sync_finish) FROM sync_logs s WHERE s.job_kind = k.job_kind AND is_complete AND is_sync) AS last_success
FROM (VALUES ('item'), ('description'), ('price_group')) AS k(job_kind) LEFT JOIN pending USING (job_kind)
GROUP BY k.job_kind
