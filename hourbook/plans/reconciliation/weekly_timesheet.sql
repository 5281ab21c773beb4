-- uses: entries, project_labels, pending_predictions
WITH times AS (
    SELECT owner_id, start_tm, label, duration AS logged, NULL AS pending
    FROM entries LEFT JOIN project_labels USING (pid)
    WHERE start_tm IS NOT NULL AND duration >= 0
    UNION ALL
    SELECT owner_id, start_tm, predicted_name, NULL, seconds_between(start_tm, end_tm)
    FROM pending_predictions
    WHERE start_tm < TIMESTAMP '2025-04-16 16:00:00' AND end_tm >= start_tm
)
SELECT
    owner_id, date_trunc('week', start_tm)::DATE AS week_start, label,
    count(logged) AS entry_count, coalesce(sum(logged), 0)::BIGINT AS logged_seconds,
    count(pending) AS pending_count, coalesce(sum(pending), 0)::BIGINT AS pending_seconds,
    logged_seconds + pending_seconds AS total_seconds
FROM times
GROUP BY owner_id, week_start, label
