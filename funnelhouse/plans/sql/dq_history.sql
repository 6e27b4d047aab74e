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
SELECT 'dq-0001' AS dq_run_id, TIMESTAMP '2025-10-15 00:00:00' AS run_timestamp, total_records,
       s_u AS score_uniqueness, s_c AS score_completeness, s_v AS score_validity, s_t AS score_timeliness,
       s_r AS score_referential_integrity,
       s_u * 0.25 + s_r * 0.25 + s_v * 0.20 + s_c * 0.20 + s_t * 0.10 AS composite_score,
       CASE WHEN s_u * 0.25 + s_r * 0.25 + s_v * 0.20 + s_c * 0.20 + s_t * 0.10 >= 95.0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT total_records,
             greatest(0.0, 100.0 * (1.0 - CAST(b_u AS DOUBLE) / total_records)) AS s_u,
             greatest(0.0, 100.0 * (1.0 - CAST(b_c AS DOUBLE) / total_records)) AS s_c,
             greatest(0.0, 100.0 * (1.0 - CAST(b_v AS DOUBLE) / total_records)) AS s_v,
             greatest(0.0, 100.0 * (1.0 - CAST(b_t AS DOUBLE) / total_records)) AS s_t,
             100.0 AS s_r
      FROM (SELECT CAST(count(*) AS BIGINT) AS total_records, count(event_id) - count(DISTINCT event_id) AS b_u,
                   count(*) FILTER (WHERE campaign_id IS NULL) AS b_c,
                   count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN
                       ('INVITE_SENT', 'INVITE_ACCEPTED', 'MESSAGE_SENT', 'REPLY_RECEIVED', 'GHOSTED')) AS b_v,
                   count(*) FILTER (WHERE event_timestamp > TIMESTAMP '2025-10-15 00:00:00') AS b_t
            FROM stg_a) WHERE total_records > 0)
UNION ALL
SELECT 'dq-0002' AS dq_run_id, TIMESTAMP '2025-12-20 00:00:00' AS run_timestamp, total_records,
       s_u AS score_uniqueness, s_c AS score_completeness, s_v AS score_validity, s_t AS score_timeliness,
       s_r AS score_referential_integrity,
       s_u * 0.25 + s_r * 0.25 + s_v * 0.20 + s_c * 0.20 + s_t * 0.10 AS composite_score,
       CASE WHEN s_u * 0.25 + s_r * 0.25 + s_v * 0.20 + s_c * 0.20 + s_t * 0.10 >= 95.0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT total_records,
             greatest(0.0, 100.0 * (1.0 - CAST(b_u AS DOUBLE) / total_records)) AS s_u,
             greatest(0.0, 100.0 * (1.0 - CAST(b_c AS DOUBLE) / total_records)) AS s_c,
             greatest(0.0, 100.0 * (1.0 - CAST(b_v AS DOUBLE) / total_records)) AS s_v,
             greatest(0.0, 100.0 * (1.0 - CAST(b_t AS DOUBLE) / total_records)) AS s_t,
             100.0 AS s_r
      FROM (SELECT CAST(count(*) AS BIGINT) AS total_records, count(event_id) - count(DISTINCT event_id) AS b_u,
                   count(*) FILTER (WHERE campaign_id IS NULL) AS b_c,
                   count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN
                       ('INVITE_SENT', 'INVITE_ACCEPTED', 'MESSAGE_SENT', 'REPLY_RECEIVED', 'GHOSTED')) AS b_v,
                   count(*) FILTER (WHERE event_timestamp > TIMESTAMP '2025-12-20 00:00:00') AS b_t
            FROM ab) WHERE total_records > 0)
