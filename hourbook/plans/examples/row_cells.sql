-- How often each eligible stored event and sighting holds each term and categorical value.
-- uses: feature_rows
WITH terms AS (
    SELECT sighting_id, owner_id, event_id, unnest(regexp_extract_all(lower(event_text), '[\p{L}\p{N}_]{2,}')) AS token
    FROM feature_rows
), categories AS (
    UNPIVOT (SELECT * REPLACE (start_hour::VARCHAR AS start_hour) FROM feature_rows)
    ON creator, summary, event_type, color_id, description, first_attendee, second_attendee, third_attendee,
        fourth_attendee, fifth_attendee, attendee_list, event_text, start_hour
    INTO NAME feature VALUE token
)
SELECT sighting_id, owner_id, event_id, 'term' AS feature, token, count(*) AS times FROM terms GROUP BY ALL
UNION ALL
SELECT sighting_id, owner_id, event_id, feature, token, 1 FROM categories
