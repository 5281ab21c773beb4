-- uses: example_cells
SELECT
    feature, token AS category,
    row_number() OVER (PARTITION BY feature ORDER BY token) - 1 AS category_index,
    count(*) AS example_count
FROM example_cells
WHERE split = 'train' AND feature <> 'term'
GROUP BY feature, token
