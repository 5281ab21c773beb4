-- uses: runs, run_overlaps, entries
SELECT
    trigger_id, owner_id, lookback_hours, events_from, entries_from,
    (SELECT count(*) FROM run_overlaps o WHERE o.trigger_id = r.trigger_id) AS event_count,
    (
        SELECT count(*) FROM entries t
        WHERE t.owner_id = r.owner_id AND t.start_tm BETWEEN r.entries_from AND date_trunc('second', r.fired_at)
    ) AS entry_count
FROM runs r
