-- The newest version of every time entry, with its times as text again.
-- uses: merge_fetched_entries
SELECT
    entry_id, owner_id,
    strftime(start_tm, '%Y-%m-%dT%H:%M:%S.%fZ') AS entry_start,
    strftime(stop_tm, '%Y-%m-%dT%H:%M:%S.%fZ') AS entry_stop,
    description, duration, pid, NULL::VARCHAR AS created_with, logged_at
FROM merge_fetched_entries
