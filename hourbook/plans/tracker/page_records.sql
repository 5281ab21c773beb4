-- Every record of the tracker's responses, and one empty record for each bad page.
WITH checked AS (
    SELECT DISTINCT page_id, owner_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS document FROM entry_pages
), numbered AS (
    SELECT
        *,
        json_type(document) IN ('ARRAY', 'NULL') AS is_good,
        unnest(CASE WHEN is_good THEN range(json_array_length(document)::BIGINT) ELSE [-1] END)::INT AS record_no
    FROM checked
), fields AS (
    SELECT
        *,
        CASE WHEN record_no >= 0 THEN json_extract(document, record_no) END AS record,
        record ->> '$.start' AS start_text, record ->> '$.stop' AS stop_text, record ->> '$.at' AS saved_text
    FROM numbered
)
SELECT
    page_id, record_no, owner_id, fetched_at,
    (record ->> '$.id')::BIGINT AS entry_id,
    instant(start_text) AS start_tm,
    instant(stop_text) AS stop_tm,
    record ->> '$.description' AS description,
    (record ->> '$.duration')::BIGINT AS duration,
    (record ->> '$.pid')::BIGINT AS pid,
    instant(saved_text) AS logged_at
FROM fields
