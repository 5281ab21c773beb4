-- uses: sync_pending, predict_projects, saved_targets
SELECT
    sync_pending.*, model_id, predicted_name, pid,
    CASE WHEN pid IS NOT NULL AND duration >= 0 THEN 'uploaded' ELSE 'failed to upload' END AS status
FROM sync_pending
JOIN predict_projects USING (owner_id, event_id)
LEFT JOIN saved_targets USING (model_id, predicted_name)
