-- uses: feature_rows, entries, project_labels
SELECT DISTINCT owner_id, event_id, entry_id, start_tm, summary, duration, label
FROM feature_rows
JOIN entries USING (owner_id, start_tm, description)
JOIN project_labels USING (pid)
WHERE creator IS NOT NULL AND event_type IS NOT NULL AND end_tm IS NOT NULL AND duration IS NOT NULL
    AND logged_at BETWEEN polled_at - INTERVAL 640 HOUR AND polled_at + INTERVAL 640 HOUR
