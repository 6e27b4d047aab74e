SELECT landing_file, line_no, event_time FROM feed_r
WHERE event_time IS NULL OR event_time > TIMESTAMP '2025-10-15 12:00:00'
