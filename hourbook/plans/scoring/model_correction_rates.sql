-- uses: entries, page_records, merge_fetched_entries, model_eras
WITH written AS (
    SELECT
        model_id, t.pid, merged.pid AS new_pid,
        merged.pid IS DISTINCT FROM t.pid AS is_corrected,
        EXISTS (FROM page_records r WHERE r.entry_id = t.entry_id AND r.logged_at >= t.logged_at) AS is_rechecked
    FROM entries t
    JOIN merge_fetched_entries merged USING (entry_id)
    LEFT JOIN model_eras ON t.logged_at >= current_from AND t.logged_at < current_until
    WHERE t.created_with = 'calendar_sync' AND t.pid IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY model_id, pid, new_pid) AS moved_alike FROM written
)
SELECT
    model_id, pid,
    count(*) AS entry_count,
    count(*) FILTER (is_rechecked) AS rechecked_count,
    count(*) FILTER (is_corrected) AS corrected_count,
    corrected_count / nullif(rechecked_count, 0) AS correction_rate,
    first(new_pid ORDER BY moved_alike DESC, new_pid) FILTER (new_pid <> pid) AS top_new_pid
FROM counted
GROUP BY model_id, pid
