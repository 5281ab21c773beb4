-- The prediction for every eligible stored event under every registered model.
-- uses: row_predictions
SELECT * EXCLUDE (sighting_id) FROM row_predictions WHERE sighting_id IS NULL
