-- uses: event_features, row_cells, model_eras
WITH known AS (
    SELECT feature, token, idf FROM model_features JOIN model_eras USING (model_id) WHERE model_age = 0
)
SELECT
    date_trunc('week', start_tm)::DATE AS week_start, feature,
    sum(times)::BIGINT AS value_count,
    sum(if(idf IS NULL, times, 0))::BIGINT AS unseen_count,
    count(DISTINCT token) FILTER (idf IS NULL) AS distinct_unseen,
    unseen_count / value_count AS unseen_rate
FROM event_features
JOIN row_cells USING (owner_id, event_id)
LEFT JOIN known USING (feature, token)
WHERE sighting_id IS NULL
GROUP BY week_start, feature
