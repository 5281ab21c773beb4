-- uses: entries, stored_events
SELECT
    t.entry_id, t.owner_id, t.start_tm, t.description, t.duration, t.pid,
    CASE
        WHEN count(e.event_id) FILTER (e.summary IS NOT DISTINCT FROM t.description) > 0 THEN 'not_eligible'
        WHEN count(e.event_id) > 0 THEN 'other_title'
        ELSE 'no_event'
    END AS reason
FROM entries t
LEFT JOIN stored_events e ON e.owner_id = t.owner_id AND e.start_tm = t.start_tm
WHERE t.created_with = 'calendar_sync' AND t.start_tm IS NOT NULL
GROUP BY t.entry_id, t.owner_id, t.start_tm, t.description, t.duration, t.pid
HAVING count(*) FILTER (e.is_eligible AND e.summary IS NOT DISTINCT FROM t.description) = 0
