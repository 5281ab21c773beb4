-- uses: build_training_set, event_predictions
SELECT
    model_id, start_tm::DATE AS work_day, count(*) AS example_count,
    count(*) FILTER (label = predicted_name) AS correct_count, correct_count / example_count AS accuracy
FROM build_training_set
JOIN event_predictions USING (owner_id, event_id)
WHERE start_tm >= current_from AND start_tm < current_until
GROUP BY model_id, work_day
