-- The one-hot slot of each categorical value.
-- uses: category_dictionary
SELECT
    feature, category AS token,
    row_number() OVER (
        ORDER BY list_position([
            'creator', 'summary', 'event_type', 'color_id', 'description', 'first_attendee', 'second_attendee',
            'third_attendee', 'fourth_attendee', 'fifth_attendee', 'attendee_list', 'event_text', 'start_hour'
        ], feature), category_index
    ) - 1 AS slot
FROM category_dictionary
