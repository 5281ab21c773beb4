-- uses: feature_rows, entries
SELECT
    s.owner_id, event_id, s.start_tm, summary,
    min(polled_at) AS first_seen, first_seen + INTERVAL 4 HOUR AS due_at, min(logged_at) AS first_logged_at
FROM feature_rows s
LEFT JOIN entries t
    ON t.owner_id = s.owner_id AND t.start_tm = s.start_tm AND t.description IS NOT DISTINCT FROM s.summary
    AND coalesce(t.pid, t.duration) IS NOT NULL
WHERE sighting_id IS NOT NULL
GROUP BY s.owner_id, event_id, s.start_tm, summary
HAVING (first_logged_at IS NULL OR first_logged_at > due_at)
    AND due_at <= (SELECT max(utc(p.polled_at)) FROM event_polls p)
