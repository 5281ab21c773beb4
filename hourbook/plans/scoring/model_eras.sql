-- Each registered model with its age (0 is the newest) and the time in which it was the current one.
SELECT
    model_id,
    row_number() OVER (ORDER BY stored_at DESC, model_id DESC) - 1 AS model_age,
    utc(stored_at) AS current_from,
    lead(utc(stored_at), 1, TIMESTAMP '9999-12-31') OVER (ORDER BY stored_at, model_id) AS current_until
FROM model_versions
