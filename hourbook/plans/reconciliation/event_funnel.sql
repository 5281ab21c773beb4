-- uses: stored_events, unlogged_events, build_training_set
WITH fates AS (
    SELECT
        e.owner_id,
        CASE
            WHEN e.event_type = 'outOfOffice' THEN 'out_of_office'
            WHEN e.start_tm IS NULL THEN 'no_start'
            WHEN NOT e.is_accepted THEN 'not_accepted'
            WHEN u.event_id IS NOT NULL THEN 'unlogged'
            WHEN x.event_id IS NOT NULL THEN 'example'
            ELSE 'unusable'
        END AS fate
    FROM stored_events e
    LEFT JOIN unlogged_events u USING (owner_id, event_id)
    LEFT JOIN (SELECT DISTINCT owner_id, event_id FROM build_training_set) x USING (owner_id, event_id)
)
SELECT owner_id, fate, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY owner_id) AS event_share
FROM fates
GROUP BY owner_id, fate
