-- Each eligible event with each entry that logs it.
-- uses: event_features, entries
SELECT e.*, t.entry_id, t.duration, t.pid, t.created_with, t.logged_at
FROM event_features e
JOIN entries t ON t.owner_id = e.owner_id AND t.start_tm = e.start_tm AND t.description IS NOT DISTINCT FROM e.summary
WHERE coalesce(t.pid, t.duration) IS NOT NULL
