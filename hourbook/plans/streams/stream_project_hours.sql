-- uses: entries
SELECT
    start_tm::DATE AS work_day, project_id, project_name, count(*) AS entry_count,
    sum(duration)::BIGINT AS logged_seconds,
    sum(if(created_with = 'calendar_sync', duration, 0))::BIGINT AS auto_seconds
FROM entries
JOIN projects ON project_id = pid
WHERE start_tm IS NOT NULL AND duration >= 0
GROUP BY ALL
