-- uses: pending_predictions
SELECT
    owner_id,
    row_number() OVER (PARTITION BY owner_id ORDER BY round(margin, 6), start_tm DESC, event_id)::INT AS review_rank,
    event_id, start_tm, summary, predicted_name, margin
FROM pending_predictions
WHERE start_tm < TIMESTAMP '2025-04-16 16:00:00'
QUALIFY review_rank <= 10
