-- uses: event_features, unlogged_events, entries, logged_pairs
WITH facts AS (
    SELECT owner_id, start_tm, 'event' AS kind, 0 AS amount FROM event_features
    UNION ALL
    SELECT owner_id, start_tm, 'unlogged', greatest(seconds_between(start_tm, end_tm), 0) FROM unlogged_events
    UNION ALL
    SELECT owner_id, start_tm, 'entry', greatest(duration, 0) FROM entries
    UNION ALL
    SELECT owner_id, start_tm, 'unmatched', 0 FROM entries ANTI JOIN logged_pairs USING (entry_id)
)
SELECT
    owner_id, start_tm::DATE AS work_day,
    count(*) FILTER (kind = 'event') AS event_count,
    count(*) FILTER (kind = 'unlogged') AS unlogged_count,
    sum(if(kind = 'unlogged', amount, 0))::BIGINT AS unlogged_seconds,
    count(*) FILTER (kind = 'entry') AS entry_count,
    count(*) FILTER (kind = 'unmatched') AS unmatched_entry_count,
    sum(if(kind = 'entry', amount, 0))::BIGINT AS logged_seconds
FROM facts
WHERE start_tm IS NOT NULL
GROUP BY ALL
