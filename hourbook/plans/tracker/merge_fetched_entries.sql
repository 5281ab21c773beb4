-- uses: entries, page_records
WITH versions AS (
    SELECT * FROM entries
    UNION ALL BY NAME
    SELECT * FROM page_records WHERE entry_id IS NOT NULL AND logged_at IS NOT NULL
)
SELECT
    entry_id, owner_id,
    CASE
        WHEN page_id IS NULL THEN 'kept'
        WHEN bool_or(page_id IS NULL) OVER (PARTITION BY entry_id) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action,
    start_tm, stop_tm, description, duration, pid, logged_at
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY entry_id ORDER BY logged_at DESC, fetched_at DESC NULLS FIRST, page_id DESC, record_no DESC
)
