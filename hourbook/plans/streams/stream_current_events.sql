-- uses: event_rows
SELECT
    owner_id, event_id, sighting_id, summary, start_tm, is_eligible,
    min(polled_at) OVER sightings AS first_seen, max(polled_at) OVER sightings AS last_seen,
    count(*) OVER sightings AS sighting_count
FROM event_rows
WHERE sighting_id IS NOT NULL
WINDOW sightings AS (PARTITION BY owner_id, event_id)
QUALIFY row_number() OVER (sightings ORDER BY updated_tm DESC NULLS LAST, polled_at DESC, sighting_id DESC) = 1
