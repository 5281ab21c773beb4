-- The terms and categorical values of each example.
-- uses: build_training_set, row_cells
SELECT owner_id, event_id, entry_id, label, split, feature, token, times
FROM build_training_set
JOIN row_cells USING (owner_id, event_id)
WHERE sighting_id IS NULL
