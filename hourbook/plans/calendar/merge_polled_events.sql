-- uses: event_rows
SELECT
    owner_id, event_id,
    CASE
        WHEN sighting_id IS NULL THEN 'kept'
        WHEN bool_or(sighting_id IS NULL) OVER (PARTITION BY owner_id, event_id) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action,
    sighting_id, updated_tm, start_tm, end_tm, summary, color_id,
    coalesce(len(attendees), 0)::INT AS attendee_cnt
FROM event_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY owner_id, event_id ORDER BY updated_tm DESC NULLS LAST, polled_at DESC NULLS FIRST, sighting_id DESC
)
