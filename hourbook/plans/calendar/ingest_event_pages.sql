-- uses: page_items
SELECT
    page_id,
    CASE WHEN is_bad THEN -1 ELSE item_no END AS item_no,
    owner_id,
    CASE WHEN is_bad THEN 'bad_page' WHEN event_id IS NULL THEN 'no_id' ELSE 'loaded' END AS outcome,
    event_id,
    item ->> '$.summary' AS summary,
    item ->> '$.description' AS description,
    item ->> '$.eventType' AS event_type,
    item ->> '$.colorId' AS color_id,
    item ->> '$.creator.email' AS creator,
    instant(start_text) AS start_tm,
    instant(end_text) AS end_tm,
    [json_extract_string(a, '$.email') FOR a IN attendees] AS attendee_emails
FROM page_items
WHERE is_bad OR item IS NOT NULL
