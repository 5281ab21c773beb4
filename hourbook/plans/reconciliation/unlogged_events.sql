-- uses: event_features, logged_pairs
SELECT owner_id, event_id, start_tm, end_tm, summary, creator, attendee_cnt, event_text
FROM event_features
ANTI JOIN logged_pairs USING (owner_id, event_id)
