-- The events that the sync at 16:00 UTC on 16 April finds pending, given only its own entry window.
-- uses: event_features, logged_pairs
SELECT owner_id, event_id, start_tm, end_tm, description, seconds_between(start_tm, end_tm) AS duration
FROM event_features
ANTI JOIN (SELECT * FROM logged_pairs WHERE start_tm >= TIMESTAMP '2025-04-16 05:00:00') USING (owner_id, event_id)
WHERE end_tm > TIMESTAMP '2025-04-16 08:00:00' AND start_tm < TIMESTAMP '2025-04-16 16:00:00'
