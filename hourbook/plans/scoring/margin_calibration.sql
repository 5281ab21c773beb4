-- uses: build_training_set, predict_projects
SELECT
    floor(margin * 4) / 4 AS margin_from, count(*) AS example_count,
    count(*) FILTER (label = predicted_name) AS correct_count, correct_count / example_count AS accuracy
FROM build_training_set
JOIN predict_projects USING (owner_id, event_id)
GROUP BY margin_from
