-- uses: pending_predictions
SELECT owner_id, event_id, project_id, e.model_id, predicted_name, candidate_count
FROM pending_predictions e
JOIN model_projects p ON p.model_id = e.model_id AND p.project_name = e.predicted_name
