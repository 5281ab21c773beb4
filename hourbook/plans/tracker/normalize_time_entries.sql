-- uses: entries
SELECT entry_id, owner_id, start_tm, stop_tm, description, duration, pid FROM entries
