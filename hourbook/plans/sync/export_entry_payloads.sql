-- uses: backfill_time_entries, stored_events
SELECT
    owner_id, event_id, t.description, []::VARCHAR[] AS tags, duration,
    replace(regexp_replace(event_start.date_time, '\.\d+', ''), 'Z', '+00:00') AS start_text,
    replace(regexp_replace(event_end.date_time, '\.\d+', ''), 'Z', '+00:00') AS stop_text,
    pid, created_with, duration % 86400 AS wrapped_duration
FROM backfill_time_entries t
JOIN stored_events USING (owner_id, event_id)
