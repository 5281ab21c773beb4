-- What each input adds to each label's score, for every eligible row under every registered model.
-- uses: feature_rows, row_cells
WITH cells AS (
    SELECT * FROM row_cells
    UNION ALL
    SELECT sighting_id, owner_id, event_id, 'bias', '', 1 FROM feature_rows
), valued AS (
    SELECT
        sighting_id, owner_id, event_id, model_id, feature, token, weights,
        CASE WHEN feature = 'term' THEN times * idf / sqrt(sum((times * idf) ** 2) OVER block) ELSE 1 END AS amount
    FROM cells
    JOIN model_features USING (feature, token)
    SEMI JOIN model_versions USING (model_id)
    WINDOW block AS (PARTITION BY sighting_id, owner_id, event_id, model_id, feature)
)
SELECT sighting_id, owner_id, event_id, model_id, feature, token, pair.label, amount * pair.weight AS contribution
FROM (SELECT *, unnest(weights) AS pair FROM valued)
