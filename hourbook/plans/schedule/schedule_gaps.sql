-- A gap opens at the end of a window that no other window carries on, and lasts until the next begins.
-- uses: runs, event_features
WITH covers AS (
    SELECT * FROM runs WHERE lookback_hours > 0
), gaps AS (
    SELECT a.owner_id, a.fired_at AS gap_start, min(b.events_from) AS gap_end
    FROM covers a
    JOIN covers b ON b.owner_id = a.owner_id AND b.fired_at > a.fired_at
    GROUP BY a.owner_id, a.fired_at
    HAVING gap_end > gap_start
)
SELECT
    *, seconds_between(gap_start, gap_end) AS gap_seconds,
    (
        SELECT count(*) FROM event_features e
        WHERE e.owner_id = g.owner_id
            AND e.start_tm BETWEEN gap_start AND gap_end AND e.end_tm BETWEEN gap_start AND gap_end
    ) AS event_count
FROM gaps g
