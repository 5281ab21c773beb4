-- uses: entries
SELECT
    entry_id, owner_id, start_tm, description, duration,
    first_value(entry_id) OVER copies AS kept_entry_id,
    count(*) OVER copies AS group_size,
    pid IS NOT DISTINCT FROM first_value(pid) OVER copies AS same_project
FROM entries
WHERE start_tm IS NOT NULL
WINDOW copies AS (
    PARTITION BY owner_id, start_tm, description ORDER BY logged_at, entry_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY entry_id <> kept_entry_id
