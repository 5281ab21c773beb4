-- uses: logged_pairs
SELECT
    owner_id, event_id, entry_id, start_tm, summary, seconds_between(start_tm, end_tm) AS scheduled_seconds,
    duration, pid, project_name
FROM logged_pairs
LEFT JOIN projects ON project_id = pid
