-- uses: run_overlaps, logged_pairs
SELECT
    trigger_id, owner_id, event_id, start_tm, end_tm, summary, count(*) AS entry_count,
    seconds_between(start_tm, entries_from) AS seconds_outside
FROM run_overlaps
JOIN logged_pairs USING (owner_id, event_id)
WHERE start_tm < entries_from
GROUP BY ALL
