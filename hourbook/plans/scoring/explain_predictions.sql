-- uses: pending_predictions, contributions
SELECT
    owner_id, event_id,
    row_number() OVER (PARTITION BY owner_id, event_id ORDER BY contribution DESC, feature, token)::INT AS reason_rank,
    predicted_name, feature, token, contribution
FROM pending_predictions
JOIN contributions USING (owner_id, event_id, model_id)
WHERE sighting_id IS NULL AND label = predicted_name AND feature <> 'bias' AND contribution > 0
QUALIFY reason_rank <= 3
