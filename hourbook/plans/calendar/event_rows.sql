-- Every stored event (null sighting_id) and every sighting, once, with instants and the eligibility rules.
WITH versions AS (
    SELECT DISTINCT * FROM calendar_events
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (utc(polled_at) AS polled_at) FROM event_polls
)
SELECT
    *,
    instant(event_start.date_time) AS start_tm,
    instant(event_end.date_time) AS end_tm,
    instant(created) AS created_tm,
    instant(updated) AS updated_tm,
    attendees IS NULL
        OR [a.response_status FOR a IN attendees IF a.is_self][1] IS NOT DISTINCT FROM 'accepted' AS is_accepted,
    event_type IS DISTINCT FROM 'outOfOffice' AND start_tm IS NOT NULL AND is_accepted AS is_eligible
FROM versions
