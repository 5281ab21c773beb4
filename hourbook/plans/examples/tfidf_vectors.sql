-- uses: example_cells, text_vocabulary
SELECT
    owner_id, event_id, entry_id, term, split, times::INT AS term_count,
    times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY owner_id, event_id, entry_id)) AS weight
FROM example_cells
JOIN text_vocabulary ON term = token AND feature = 'term'
