, mended AS (
    SELECT landing_file, line_no, landed_at, event_id, lead_id,
           CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                     AND strftime(try_cast(plain AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = substr(plain, 1, 19)
                THEN try_cast(plain AS TIMESTAMP) END AS event_time
    FROM (SELECT *, replace(replace(event_timestamp, 'T', ' '), 'Z', '') AS plain FROM feed_r WHERE reason IS NOT NULL)
),
judged AS (
    SELECT *, CASE WHEN lead_id IS NULL OR lead_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>')
                       THEN 'Missing lead_id'
                   WHEN event_id IS NULL OR event_id = '' THEN 'Missing event_id'
                   WHEN event_time IS NULL THEN 'Invalid event_timestamp' END AS reason
    FROM mended
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, reason IS NULL ORDER BY landed_at, landing_file, line_no) AS rn FROM judged
)
SELECT landing_file, line_no, event_id, event_time AS event_timestamp,
       CASE WHEN reason IS NOT NULL THEN 'REJECTED' WHEN rn = 1 AND event_id NOT IN (SELECT event_id FROM stg) THEN 'STAGED'
            ELSE 'REPEAT' END AS outcome, reason
FROM numbered
