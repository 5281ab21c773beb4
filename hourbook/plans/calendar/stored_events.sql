-- Every event of the stored calendar, once.
-- uses: event_rows
SELECT * FROM event_rows WHERE sighting_id IS NULL
