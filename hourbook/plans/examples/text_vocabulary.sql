-- uses: build_training_set, example_cells
SELECT
    token AS term,
    row_number() OVER (ORDER BY token) - 1 AS term_index,
    count(*) AS doc_freq,
    sum(times)::BIGINT AS total_count,
    ln((1 + (SELECT count(*) FROM build_training_set WHERE split = 'train')) / (1 + count(*))) + 1 AS idf
FROM example_cells
WHERE split = 'train' AND feature = 'term'
GROUP BY token
