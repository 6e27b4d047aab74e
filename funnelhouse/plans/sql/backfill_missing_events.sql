, a_rows AS (SELECT * FROM feed_r WHERE landed_at <= TIMESTAMP '2025-10-15 00:00:00'
                 AND (event_time IS NULL OR event_time > TIMESTAMP '1970-01-01 00:00:00')),
wa AS (SELECT coalesce(max(event_time) FILTER (WHERE reason IS NULL), TIMESTAMP '1970-01-01 00:00:00') AS w FROM a_rows),
stg_a AS (SELECT event_id, event_time AS event_timestamp, lead_id, campaign_id, event_type, agent_id,
                 'run-a' AS run_id, TIMESTAMP '2025-10-15 00:00:00' AS ingested_at
          FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, landing_file, line_no) AS rn
                FROM a_rows WHERE reason IS NULL) WHERE rn = 1),
stg_b AS (SELECT event_id, event_time AS event_timestamp, lead_id, campaign_id, event_type, agent_id,
                 'run-b' AS run_id, TIMESTAMP '2025-12-20 00:00:00' AS ingested_at
          FROM (SELECT f.*, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, landing_file, line_no) AS rn
                FROM feed_r f, wa WHERE f.reason IS NULL AND f.event_time > wa.w) 
          WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM stg_a))
, ab AS (SELECT * FROM stg_a UNION ALL SELECT * FROM stg_b)
SELECT * FROM ab
UNION ALL
SELECT event_id, event_timestamp, lead_id, campaign_id, event_type, agent_id, 'backfill-0001' AS run_id,
       TIMESTAMP '2025-12-22 00:00:00' AS ingested_at
FROM stg WHERE event_id NOT IN (SELECT event_id FROM ab)
