-- uses: tfidf_vectors, build_training_set
SELECT
    label,
    row_number() OVER (PARTITION BY label ORDER BY round(sum(weight), 6) DESC, term)::INT AS term_rank,
    term, sum(weight) AS total_weight, count(*) AS example_count
FROM tfidf_vectors
JOIN build_training_set USING (owner_id, event_id, entry_id, split)
WHERE split = 'train'
GROUP BY label, term
QUALIFY term_rank <= 20
