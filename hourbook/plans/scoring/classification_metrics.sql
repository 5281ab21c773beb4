-- uses: build_training_set, stratified_folds, predict_projects
WITH judged AS (
    SELECT coalesce('fold' || fold, 'test') AS subset, x.label, predicted_name
    FROM build_training_set x
    JOIN predict_projects USING (owner_id, event_id)
    LEFT JOIN stratified_folds USING (owner_id, event_id, entry_id)
), classes AS (
    SELECT
        subset, class,
        count(*) FILTER (label = class)::DOUBLE AS actual,
        count(*) FILTER (predicted_name = class)::DOUBLE AS predicted,
        count(*) FILTER (label = class AND predicted_name = class)::DOUBLE AS correct,
        coalesce(correct / nullif(actual, 0), 0) AS class_recall,
        coalesce(correct / nullif(predicted, 0), 0) AS class_precision
    FROM (SELECT *, unnest(list_distinct([label, predicted_name])) AS class FROM judged)
    GROUP BY subset, class
)
SELECT
    subset,
    sum(actual)::BIGINT AS example_count,
    sum(correct) / sum(actual) AS accuracy,
    avg(class_recall) AS macro_recall,
    sum(actual * class_precision) / sum(actual) AS weighted_precision,
    coalesce(sum(actual * 2 * class_precision * class_recall / nullif(class_precision + class_recall, 0)), 0)
        / sum(actual) AS weighted_f1,
    coalesce(1 - (1 - accuracy) / nullif(1 - sum(actual * predicted) / sum(actual) ** 2, 0), 0) AS kappa,
    coalesce(
        (sum(correct) * sum(actual) - sum(actual * predicted))
            / nullif(sqrt((sum(actual) ** 2 - sum(predicted ** 2)) * (sum(actual) ** 2 - sum(actual ** 2))), 0),
        0
    ) AS mcc
FROM classes
GROUP BY subset
