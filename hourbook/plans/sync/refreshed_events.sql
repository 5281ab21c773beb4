-- The newest version of every event among the stored rows, the items of raw responses and the polls.
-- uses: page_items
WITH items AS (
    SELECT
        'page' AS event_source, 1 AS source_rank, owner_id, event_id, fetched_at, page_id, item_no,
        item ->> '$.updated' AS updated,
        item ->> '$.summary' AS summary,
        item ->> '$.description' AS description,
        item ->> '$.eventType' AS event_type,
        item ->> '$.colorId' AS color_id,
        {'email': item ->> '$.creator.email'} AS creator,
        {'date_time': start_text, 'all_day': NULL, 'time_zone': NULL} AS event_start,
        {'date_time': end_text, 'all_day': NULL, 'time_zone': NULL} AS event_end,
        [
            {
                'email': json_extract_string(a, '$.email'),
                'is_self': json_extract_string(a, '$.self')::BOOLEAN,
                'response_status': json_extract_string(a, '$.responseStatus')
            }
            FOR a IN attendees
        ] AS attendees
    FROM page_items
    WHERE event_id IS NOT NULL
), versions AS (
    SELECT 'stored' AS event_source, 0 AS source_rank, * FROM calendar_events
    UNION ALL BY NAME
    SELECT * FROM items
    UNION ALL BY NAME
    SELECT 'poll' AS event_source, 2 AS source_rank, * FROM event_polls
)
SELECT
    owner_id, event_id, event_source, created, updated, summary, description, event_type, color_id, creator,
    event_start, event_end, attendees
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY owner_id, event_id
    ORDER BY
        instant(updated) DESC NULLS LAST, source_rank,
        fetched_at DESC, page_id DESC, item_no DESC, polled_at DESC, sighting_id DESC
)
