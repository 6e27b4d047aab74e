SELECT landing_file, line_no, event_time, reason IS NULL AS is_valid, reason FROM feed_r
