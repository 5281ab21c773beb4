-- uses: logged_pairs, project_labels
SELECT
    owner_id, event_id, entry_id, start_tm, creator, summary, description, event_type, color_id,
    first_attendee, second_attendee, third_attendee, fourth_attendee, fifth_attendee,
    attendee_list, attendee_cnt, start_hour, event_text, duration, label,
    row_number() OVER (PARTITION BY owner_id, label ORDER BY start_tm DESC, event_id, entry_id) - 1 AS event_order,
    count(*) OVER (PARTITION BY owner_id, label) - 1 AS event_count,
    CASE WHEN event_order = 0 AND event_count >= 2 THEN 'test' ELSE 'train' END AS split
FROM logged_pairs
JOIN project_labels USING (pid)
WHERE summary IS NOT NULL AND creator IS NOT NULL AND event_type IS NOT NULL AND end_tm IS NOT NULL
    AND duration IS NOT NULL
