SELECT log_id, job_kind,
       IF(job_kind = 'item', coalesce(l.is_price_list_new, false), l.is_price_list_new) AS is_price_list_new,
       coalesce(l.is_sync, false) AS is_sync, coalesce(l.is_complete, false) AS is_complete,
       coalesce(l.sync_date, TIMESTAMPTZ '2025-03-11 00:00:00+00') AS sync_date, sync_finish,
       list_filter([IF(l.is_complete IS NULL, 'is_complete', NULL),
                    IF(l.is_price_list_new IS NULL AND job_kind = 'item', 'is_price_list_new', NULL),
                    IF(l.is_sync IS NULL, 'is_sync', NULL),
                    IF(l.sync_date IS NULL, 'sync_date', NULL)], lambda name: name IS NOT NULL) AS defaulted
FROM sync_logs l
