-- uses: page_items
WITH judged AS (
    SELECT
        *,
        [json_extract_string(a, '$.responseStatus') FOR a IN attendees IF json_extract_string(a, '$.self') = 'true'][1]
            AS response,
        json_extract_string(item, '$.eventType') IS DISTINCT FROM 'outOfOffice' AND instant(start_text) IS NOT NULL
            AND (attendees IS NULL OR response = 'accepted') AS is_eligible
    FROM page_items
)
SELECT
    page_id, owner_id, utc(fetched_at) AS fetched_at, is_bad,
    count(event_id)::INT AS loaded_count,
    (count(item) - count(event_id))::INT AS rejected_count,
    count(event_id) FILTER (is_eligible)::INT AS eligible_count
FROM judged
GROUP BY ALL
