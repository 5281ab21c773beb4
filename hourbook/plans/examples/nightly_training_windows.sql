-- uses: nightly_examples
SELECT
    run_at, label, sum(size)::BIGINT AS example_count, count(*) AS owner_count,
    count(*) FILTER (size >= 3) AS test_count
FROM (SELECT run_at, label, owner_id, count(*) AS size FROM nightly_examples GROUP BY ALL)
GROUP BY run_at, label
