-- uses: normalize_time_entries
SELECT * FROM normalize_time_entries
WHERE start_tm BETWEEN TIMESTAMP '2025-04-16 16:00:00' - INTERVAL 643 HOUR AND TIMESTAMP '2025-04-16 16:00:00'
