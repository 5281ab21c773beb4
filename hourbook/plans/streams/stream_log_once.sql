-- The stream logs the earliest sighting of the first batch that has one. This is the result for one batch.
-- uses: sighting_uploads
SELECT * EXCLUDE (polled_at)
FROM sighting_uploads
QUALIFY row_number() OVER (PARTITION BY owner_id, event_id, start_tm, description ORDER BY polled_at, sighting_id) = 1
