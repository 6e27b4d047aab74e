, ranked AS (
    SELECT landing_file, line_no, landed_at,
           first_value(landing_file) OVER w AS first_landing_file, first_value(line_no) OVER w AS first_line_no,
           first_value(landed_at) OVER w AS first_landed_at, row_number() OVER w AS rn
    FROM outreach_feed
    WINDOW w AS (PARTITION BY event_id, event_timestamp, lead_id, campaign_id, event_type, agent_id
                 ORDER BY landed_at, landing_file, line_no))
SELECT landing_file, line_no, first_landing_file, first_line_no,
       CAST(epoch_us(landed_at) - epoch_us(first_landed_at) AS DOUBLE) / 3600000000.0 AS hours_later
FROM ranked WHERE rn > 1
