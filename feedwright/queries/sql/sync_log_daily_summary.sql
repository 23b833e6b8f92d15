SELECT job_kind, make_timestamp(epoch_us(sync_date))::DATE AS sync_day, count(*) AS runs,
       count(*) FILTER (WHERE is_complete) AS completed, count(*) FILTER (WHERE is_complete AND is_sync) AS succeeded,
       sum(coalesce(count_items, 0))::BIGINT AS items_seen, sum(coalesce(item_add, 0))::BIGINT AS items_added,
       sum(coalesce(item_price_update, 0))::BIGINT AS prices_updated,
       avg((epoch_us(sync_finish) - epoch_us(sync_date)) / 1e6)
           FILTER (WHERE is_complete AND sync_finish >= sync_date) AS mean_seconds
FROM sync_logs WHERE sync_date IS NOT NULL GROUP BY ALL
