-- uses: entries
WITH spans AS (
    SELECT owner_id, entry_id, date_trunc('second', start_tm) AS began, date_trunc('second', stop_tm) AS ended
    FROM entries
    WHERE ended > began
), marked AS (
    SELECT *, coalesce(began >= max(ended) OVER earlier, true) AS opens_block
    FROM spans
    WINDOW earlier AS (PARTITION BY owner_id ORDER BY began, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, sum(opens_block::INT) OVER (PARTITION BY owner_id ORDER BY began, entry_id) AS block_no FROM marked
)
SELECT
    owner_id, min(began) AS block_start, max(ended) AS block_end, count(*) AS entry_count,
    sum(seconds_between(began, ended))::BIGINT AS logged_seconds,
    logged_seconds - seconds_between(block_start, block_end) AS excess_seconds
FROM numbered
GROUP BY owner_id, block_no
HAVING count(*) > 1
