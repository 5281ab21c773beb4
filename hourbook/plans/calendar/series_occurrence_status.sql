-- uses: expand_recurring_events, stored_events, unlogged_events
SELECT
    o.owner_id, o.series_id, o.occurrence_no, o.start_tm AS planned_start, e.event_id,
    CASE
        WHEN e.event_id IS NULL THEN 'deleted'
        WHEN NOT e.is_eligible THEN 'not_eligible'
        WHEN u.event_id IS NOT NULL THEN 'unlogged'
        ELSE 'logged'
    END AS occurrence_status,
    seconds_between(o.start_tm, e.start_tm) AS moved_seconds
FROM expand_recurring_events o
LEFT JOIN stored_events e
    ON e.owner_id = o.owner_id AND e.recurring_event_id = o.series_id
    AND instant(e.original_start_time.date_time) = o.start_tm
LEFT JOIN unlogged_events u ON u.owner_id = e.owner_id AND u.event_id = e.event_id
WHERE o.start_tm >= TIMESTAMP '2025-04-16 16:00:00' - INTERVAL 640 HOUR AND o.start_tm < TIMESTAMP '2025-04-16 16:00:00'
QUALIFY row_number() OVER (PARTITION BY o.owner_id, o.series_id, o.occurrence_no ORDER BY e.event_id) = 1
