-- Each run with each event of its owner that overlaps its window.
-- uses: runs, stored_events
SELECT r.*, e.event_id, e.created_tm IS NULL OR e.created_tm <= r.fired_at AS is_seen
FROM runs r
JOIN stored_events e ON e.owner_id = r.owner_id AND e.end_tm > r.events_from AND e.start_tm < r.fired_at
