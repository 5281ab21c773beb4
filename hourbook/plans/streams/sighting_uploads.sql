-- What an upload would make of each unlogged sighting under the newest model.
-- uses: stream_unlogged_events, row_predictions, saved_targets
SELECT
    owner_id, event_id, start_tm, summary AS description, sighting_id, end_tm,
    seconds_between(start_tm, end_tm) AS duration, predicted_name, pid,
    CASE WHEN pid IS NOT NULL AND duration >= 0 THEN 'uploaded' ELSE 'failed to upload' END AS status,
    polled_at
FROM stream_unlogged_events
JOIN row_predictions USING (sighting_id, owner_id, event_id)
LEFT JOIN saved_targets USING (model_id, predicted_name)
WHERE model_age = 0
