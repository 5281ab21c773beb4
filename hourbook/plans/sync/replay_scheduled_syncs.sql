-- uses: run_overlaps, unlogged_events, event_predictions, saved_targets
SELECT
    trigger_id, e.owner_id, e.event_id, start_tm, model_id, predicted_name, pid,
    CASE WHEN pid IS NOT NULL AND seconds_between(start_tm, end_tm) >= 0 THEN 'uploaded' ELSE 'failed to upload' END
        AS status
FROM unlogged_events e
JOIN run_overlaps USING (owner_id, event_id)
LEFT JOIN event_predictions p
    ON p.owner_id = e.owner_id AND p.event_id = e.event_id AND fired_at >= current_from AND fired_at < current_until
LEFT JOIN saved_targets USING (model_id, predicted_name)
WHERE is_seen
QUALIFY 0 = count(*) FILTER (status = 'uploaded') OVER (
    PARTITION BY e.owner_id, start_tm, summary ORDER BY fired_at, trigger_id
    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
