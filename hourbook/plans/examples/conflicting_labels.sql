-- uses: build_training_set
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY owner_id, summary, label) AS label_size FROM build_training_set
)
SELECT
    owner_id, summary, count(*) AS example_count, count(DISTINCT label)::INT AS label_count,
    first(label ORDER BY label_size DESC, label) AS top_label, max(label_size) AS top_count,
    first(label ORDER BY start_tm DESC, entry_id DESC) AS latest_label
FROM counted
GROUP BY owner_id, summary
HAVING label_count > 1
