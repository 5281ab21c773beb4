-- The prediction for every eligible stored event and sighting under every registered model.
-- uses: contributions, model_eras
WITH scores AS (
    SELECT sighting_id, owner_id, event_id, model_id, label, sum(contribution) AS score FROM contributions GROUP BY ALL
)
SELECT
    sighting_id, owner_id, event_id, model_eras.*,
    label AS predicted_name, score, score - lead(score) OVER best AS margin
FROM scores
JOIN model_eras USING (model_id)
WINDOW best AS (PARTITION BY sighting_id, owner_id, event_id, model_id ORDER BY score DESC, label)
QUALIFY row_number() OVER best = 1
