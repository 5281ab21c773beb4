-- Every scheduler message, once, with its windows.
WITH numerals AS (
    SELECT DISTINCT to_base64(encode(lpad(number::VARCHAR, width::INT, '0'))) AS payload, number::INT AS number
    FROM (SELECT number, unnest(range(len(number::VARCHAR), 5)) AS width FROM range(10000) t(number))
)
SELECT DISTINCT
    trigger_id, owner_id, utc(t.fired_at) AS fired_at,
    coalesce(number, 8) AS lookback_hours,
    utc(t.fired_at) - to_hours(lookback_hours) AS events_from,
    date_trunc('second', events_from - INTERVAL 3 HOUR) AS entries_from
FROM sync_triggers t
LEFT JOIN numerals USING (payload)
