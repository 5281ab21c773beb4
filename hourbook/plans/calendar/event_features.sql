-- uses: feature_rows
SELECT * EXCLUDE (sighting_id, polled_at) FROM feature_rows WHERE sighting_id IS NULL
