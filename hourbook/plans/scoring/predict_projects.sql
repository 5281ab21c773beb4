-- uses: event_predictions
SELECT owner_id, event_id, model_id, predicted_name, score, margin FROM event_predictions WHERE model_age = 0
