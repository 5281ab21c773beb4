-- uses: page_records
SELECT
    page_id, record_no, owner_id,
    CASE WHEN record_no < 0 THEN 'bad_page' ELSE 'loaded' END AS outcome,
    entry_id, start_tm, stop_tm,
    CASE WHEN record_no >= 0 AND count(description) OVER page = 0 THEN 'na' ELSE description END AS description,
    duration,
    CASE WHEN record_no >= 0 AND count(pid) OVER page = 0 THEN -1 ELSE pid END AS pid
FROM page_records
WINDOW page AS (PARTITION BY page_id)
