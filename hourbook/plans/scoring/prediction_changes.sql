-- uses: event_features, event_predictions
SELECT
    owner_id, event_id, summary, earlier.predicted_name AS old_name, newest.predicted_name AS new_name,
    earlier.margin AS old_margin, newest.margin AS new_margin
FROM event_features
JOIN event_predictions earlier USING (owner_id, event_id)
JOIN event_predictions newest USING (owner_id, event_id)
WHERE earlier.model_age = 1 AND newest.model_age = 0 AND old_name <> new_name
