-- uses: pending_predictions
SELECT
    owner_id, event_id, start_tm, end_tm, summary AS description, duration, model_id, predicted_name, pid, status,
    CASE
        WHEN candidate_count IS NULL THEN 'unknown_project'
        WHEN candidate_count > 1 THEN 'ambiguous_project'
        WHEN end_tm IS NULL THEN 'no_end'
        WHEN duration < 0 THEN 'ends_before_start'
    END AS reason
FROM pending_predictions
WHERE start_tm < TIMESTAMP '2025-04-16 16:00:00'
