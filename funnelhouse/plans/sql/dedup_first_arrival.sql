SELECT event_id, arg_min(landing_file, (landed_at, landing_file, line_no)) AS landing_file,
       arg_min(line_no, (landed_at, landing_file, line_no)) AS line_no, CAST(count(*) AS BIGINT) AS copies
FROM feed_r WHERE reason IS NULL GROUP BY event_id
