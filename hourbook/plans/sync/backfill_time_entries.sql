-- uses: entries, pending_predictions
SELECT owner_id, entry_id, NULL AS event_id, start_tm, stop_tm, description, duration, pid, created_with FROM entries
UNION ALL
SELECT owner_id, NULL, event_id, start_tm, end_tm, summary, duration, pid, 'calendar_sync'
FROM pending_predictions
WHERE start_tm < TIMESTAMP '2025-04-16 16:00:00' AND status = 'uploaded'
