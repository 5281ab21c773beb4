-- uses: stored_events
SELECT
    owner_id, event_id, start_tm, end_tm, summary,
    CASE WHEN event_type = 'outOfOffice' THEN 'out_of_office' WHEN NOT is_accepted THEN 'not_accepted' END
        AS exclusion_reason
FROM stored_events
WHERE end_tm > TIMESTAMP '2025-04-16 16:00:00' - INTERVAL 640 HOUR AND start_tm < TIMESTAMP '2025-04-16 16:00:00'
