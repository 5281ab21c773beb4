-- uses: pending_predictions
SELECT
    predicted_name, pid,
    CASE
        WHEN candidate_count IS NULL THEN 'unknown'
        WHEN candidate_count > 1 THEN 'ambiguous'
        WHEN project_id IS NULL THEN 'deleted'
        WHEN project_name <> predicted_name THEN 'renamed'
        ELSE 'current'
    END AS target_status,
    count(*) AS event_count, count(DISTINCT owner_id) AS owner_count
FROM pending_predictions
LEFT JOIN projects ON project_id = pid
GROUP BY ALL
