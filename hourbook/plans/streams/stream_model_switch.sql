-- uses: feature_rows, row_predictions
SELECT s.sighting_id, s.owner_id, s.event_id, polled_at, model_id, predicted_name, score
FROM feature_rows s
LEFT JOIN row_predictions p ON p.sighting_id = s.sighting_id AND polled_at >= current_from AND polled_at < current_until
WHERE s.sighting_id IS NOT NULL
