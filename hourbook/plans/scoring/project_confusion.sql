-- uses: build_training_set, predict_projects
SELECT
    label, predicted_name, count(*) AS example_count,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share,
    count(*) / sum(count(*)) OVER (PARTITION BY predicted_name) AS prediction_share
FROM build_training_set
JOIN predict_projects USING (owner_id, event_id)
GROUP BY label, predicted_name
