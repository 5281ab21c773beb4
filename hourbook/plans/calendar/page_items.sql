-- Every calendar response with its items; a page without items has one row with a null item.
WITH checked AS (
    SELECT DISTINCT page_id, owner_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS document FROM event_pages
), judged AS (
    SELECT
        *,
        json_type(document) IS DISTINCT FROM 'OBJECT' OR json_exists(document, '$.error') AS is_bad,
        CASE WHEN is_bad THEN [] ELSE json_extract(document, '$.items[*]') END AS items
    FROM checked
), numbered AS (
    SELECT *, unnest(range(greatest(len(items), 1)))::INT AS item_no FROM judged
)
SELECT
    page_id, owner_id, fetched_at, is_bad, item_no,
    items[item_no + 1] AS item,
    item ->> '$.id' AS event_id,
    item ->> '$.start.dateTime' AS start_text,
    item ->> '$.end.dateTime' AS end_text,
    CASE WHEN json_type(item, '$.attendees') = 'ARRAY' THEN json_extract(item, '$.attendees[*]') END AS attendees
FROM numbered
