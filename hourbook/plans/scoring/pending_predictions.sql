-- Each unlogged event with the newest model's prediction and what an upload would make of it.
-- uses: unlogged_events, predict_projects, saved_targets
SELECT
    *, seconds_between(start_tm, end_tm) AS duration,
    CASE WHEN pid IS NOT NULL AND duration >= 0 THEN 'uploaded' ELSE 'failed to upload' END AS status
FROM unlogged_events
JOIN predict_projects USING (owner_id, event_id)
LEFT JOIN saved_targets USING (model_id, predicted_name)
