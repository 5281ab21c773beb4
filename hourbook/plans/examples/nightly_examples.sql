-- Each weekday retraining with each example in its windows.
-- uses: build_training_set, event_features
WITH nights AS (
    SELECT timezone('UTC', timezone('Europe/Budapest', night)) AS run_at
    FROM generate_series(TIMESTAMP '2025-03-03 22:00:00', TIMESTAMP '2025-04-15 22:00:00', INTERVAL 1 DAY) t(night)
    WHERE isodow(night) <= 5
)
SELECT run_at, x.*
FROM build_training_set x
JOIN event_features e USING (owner_id, event_id)
JOIN nights
    ON e.end_tm > run_at - INTERVAL 640 HOUR AND e.start_tm < run_at AND e.start_tm >= run_at - INTERVAL 643 HOUR
