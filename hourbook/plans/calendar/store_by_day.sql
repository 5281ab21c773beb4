-- uses: merge_polled_events, merge_fetched_entries
WITH stored AS (
    SELECT 'events' AS dataset, end_tm::DATE AS store_day, owner_id, merge_action, start_tm FROM merge_polled_events
    UNION ALL
    SELECT 'entries', start_tm::DATE, owner_id, merge_action, start_tm FROM merge_fetched_entries
)
SELECT
    dataset, store_day,
    count(*) AS row_count,
    count(DISTINCT owner_id) AS owner_count,
    count(*) FILTER (merge_action <> 'kept') AS changed_count,
    min(start_tm) AS first_start,
    max(start_tm) AS last_start
FROM stored
GROUP BY dataset, store_day
