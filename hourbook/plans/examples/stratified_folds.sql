-- uses: build_training_set
SELECT
    owner_id, event_id, entry_id, label,
    (ntile(3) OVER (PARTITION BY owner_id, label ORDER BY event_order) - 1)::INT AS fold
FROM build_training_set
WHERE split = 'train'
