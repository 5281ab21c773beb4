-- uses: example_cells, category_slots
SELECT
    owner_id, event_id, entry_id, split,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
    (SELECT count(*) FROM category_slots) AS width
FROM example_cells
LEFT JOIN category_slots USING (feature, token)
GROUP BY owner_id, event_id, entry_id, split
