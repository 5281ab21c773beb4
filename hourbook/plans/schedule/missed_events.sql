-- uses: runs, run_overlaps, stored_events, unlogged_events
WITH enrolled AS (
    SELECT owner_id, min(fired_at) AS first_fired, max(fired_at) AS last_fired FROM runs GROUP BY owner_id
), sights AS (
    SELECT owner_id, event_id, bool_or(is_seen) AS is_seen FROM run_overlaps GROUP BY owner_id, event_id
), missed AS (
    SELECT e.*, CASE WHEN is_seen IS NULL THEN 'no_window' ELSE 'created_late' END AS reason
    FROM stored_events e
    SEMI JOIN unlogged_events USING (owner_id, event_id)
    JOIN enrolled USING (owner_id)
    LEFT JOIN sights USING (owner_id, event_id)
    WHERE e.end_tm IS NOT NULL AND e.start_tm >= first_fired AND e.start_tm < last_fired AND is_seen IS NOT TRUE
)
SELECT
    m.owner_id, m.event_id, m.start_tm, m.reason, r.trigger_id AS next_trigger_id,
    (seconds_between(m.end_tm, r.fired_at) // 3600 + 1)::INT AS hours_needed
FROM missed m
LEFT JOIN runs r
    ON r.owner_id = m.owner_id AND r.fired_at > m.start_tm AND r.fired_at >= coalesce(m.created_tm, m.start_tm)
QUALIFY row_number() OVER (PARTITION BY m.owner_id, m.event_id ORDER BY r.fired_at, r.trigger_id) = 1
