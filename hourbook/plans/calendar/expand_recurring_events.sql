-- A wall-clock time that occurs twice takes the earlier instant, whereas timezone() gives the later one.
WITH valid AS (
    SELECT DISTINCT * FROM event_series
    WHERE first_start IS NOT NULL AND every_days >= 1 AND length_minutes IS NOT NULL
        AND time_zone IN (SELECT name FROM pg_timezone_names())
), numbered AS (
    SELECT
        *, unnest(range(date_diff('day', first_start, TIMESTAMP '2025-07-01') // every_days + 1))::INT AS occurrence_no
    FROM valid
), timed AS (
    SELECT
        *,
        first_start + to_days(occurrence_no * every_days) AS wall_clock,
        timezone(time_zone, wall_clock) AS later,
        later - INTERVAL 1 HOUR AS earlier,
        CASE WHEN timezone(time_zone, earlier) = wall_clock THEN utc(earlier) ELSE utc(later) END AS start_tm
    FROM numbered
)
SELECT owner_id, series_id, occurrence_no, summary, start_tm, start_tm + to_minutes(length_minutes) AS end_tm
FROM timed
WHERE wall_clock < TIMESTAMP '2025-07-01' AND (repeat_until IS NULL OR wall_clock <= repeat_until)
