-- The features of every eligible stored event and sighting.
-- uses: event_rows
SELECT
    sighting_id, polled_at, owner_id, event_id, start_tm, end_tm,
    e.creator.email AS creator,
    summary,
    summary AS description,
    event_type,
    coalesce(color_id, '99') AS color_id,
    coalesce(attendees[1].email, '') AS first_attendee,
    coalesce(attendees[2].email, '') AS second_attendee,
    coalesce(attendees[3].email, '') AS third_attendee,
    coalesce(attendees[4].email, '') AS fourth_attendee,
    coalesce(attendees[5].email, '') AS fifth_attendee,
    coalesce(array_to_string([a.email FOR a IN attendees IF a.email IS NOT NULL], ', '), '') AS attendee_list,
    coalesce(len(attendees), 0)::INT AS attendee_cnt,
    TRY_CAST(event_start.date_time[12:13] AS INT) AS start_hour,
    summary || ' ' || coalesce(e.description, '') AS event_text
FROM event_rows e
WHERE is_eligible
