-- uses: feature_rows, entries
SELECT sighting_id, owner_id, event_id, polled_at, start_tm, end_tm, summary
FROM feature_rows s
WHERE end_tm > polled_at - INTERVAL 8 HOUR AND start_tm < polled_at AND NOT EXISTS (
    SELECT 1 FROM entries t
    WHERE t.owner_id = s.owner_id AND t.start_tm = s.start_tm AND t.description IS NOT DISTINCT FROM s.summary
        AND coalesce(t.pid, t.duration) IS NOT NULL
)
