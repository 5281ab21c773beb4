-- uses: stored_events
SELECT
    owner_id, event_id, start_tm, summary,
    row_number() OVER (PARTITION BY owner_id ORDER BY start_tm NULLS LAST, event_id) AS event_rank
FROM stored_events
