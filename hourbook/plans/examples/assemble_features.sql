-- uses: row_cells, unlogged_events, text_vocabulary, category_slots
WITH cells AS (
    SELECT * FROM row_cells SEMI JOIN unlogged_events USING (owner_id, event_id) WHERE sighting_id IS NULL
)
SELECT
    owner_id, event_id, term_index AS feature_index, 'text' AS block,
    times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY owner_id, event_id)) AS feature_value
FROM cells
JOIN text_vocabulary ON term = token AND feature = 'term'
UNION ALL
SELECT owner_id, event_id, (SELECT count(*) FROM text_vocabulary) + slot, 'category', 1
FROM cells
JOIN category_slots USING (feature, token)
