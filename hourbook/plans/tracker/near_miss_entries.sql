-- uses: unlogged_events, entries
SELECT
    e.owner_id, e.event_id, t.entry_id,
    seconds_between(e.start_tm, t.start_tm) AS offset_seconds,
    t.description = e.summary AS same_title,
    count(*) OVER (PARTITION BY e.owner_id, e.event_id) AS candidate_count
FROM unlogged_events e
JOIN entries t
    ON t.owner_id = e.owner_id
    AND regexp_replace(trim(lower(t.description), ' '), ' +', ' ', 'g')
        = regexp_replace(trim(lower(e.summary), ' '), ' +', ' ', 'g')
WHERE coalesce(t.pid, t.duration) IS NOT NULL AND abs(epoch_us(t.start_tm) - epoch_us(e.start_tm)) <= 900000000
QUALIFY 1 = row_number() OVER (
    PARTITION BY e.owner_id, e.event_id ORDER BY abs(epoch_us(t.start_tm) - epoch_us(e.start_tm)), t.entry_id
)
