-- Every time entry, once, with instants.
SELECT DISTINCT
    entry_id, owner_id, instant(entry_start) AS start_tm, instant(entry_stop) AS stop_tm,
    description, duration, pid, created_with, utc(logged_at) AS logged_at
FROM time_entries
