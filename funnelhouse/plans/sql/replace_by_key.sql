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
, stored AS (SELECT date_sk, total_invites, total_messages, acceptance_rate, reply_rate, ghosting_rate,
        rolling_7d_acceptance_avg, rolling_7d_acceptance_std, z AS z_score_acceptance,
        CAST(CASE WHEN z < -2.0 THEN 85 WHEN z < -1.0 THEN 50 ELSE 15 END AS INTEGER) AS composite_risk_score,
        CAST(CASE WHEN z < -2.0 THEN 15 WHEN z < -1.0 THEN 25 ELSE 30 END AS INTEGER) AS recommended_invite_limit,
        CAST(CASE WHEN z < -2.0 THEN 25 WHEN z < -1.0 THEN 40 ELSE 60 END AS INTEGER) AS recommended_message_limit,
        CASE WHEN z < -2.0 THEN 'CRITICAL: Acceptance Collapse' WHEN z < -1.0 THEN 'WARNING: Elevated Risk'
             ELSE 'HEALTHY' END AS risk_status
 FROM (SELECT date_sk, invites AS total_invites, messages AS total_messages, coalesce(ar, 0.0) AS acceptance_rate,
              coalesce(rr, 0.0) AS reply_rate, coalesce(gr, 0.0) AS ghosting_rate, coalesce(m, 0.0) AS rolling_7d_acceptance_avg,
              CAST(0.15 AS DOUBLE) AS rolling_7d_acceptance_std,
              CASE WHEN m IS NULL THEN 0.0 ELSE (ar - m) / CAST(0.15 AS DOUBLE) END AS z
       FROM (SELECT *, avg(ar) OVER (ORDER BY date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m
             FROM (SELECT date_sk, invites, messages, CAST(accepts AS DOUBLE) / NULLIF(invites, 0) AS ar,
                          CAST(replies AS DOUBLE) / NULLIF(messages, 0) AS rr, CAST(ghosted AS DOUBLE) / NULLIF(messages, 0) AS gr
                   FROM (SELECT CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_sk,
                                CAST(count(*) FILTER (WHERE event_type = 'INVITE_SENT') AS BIGINT) AS invites,
                                CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
                                CAST(count(*) FILTER (WHERE event_type = 'MESSAGE_SENT') AS BIGINT) AS messages,
                                CAST(count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies,
                                CAST(count(*) FILTER (WHERE event_type = 'GHOSTED') AS BIGINT) AS ghosted
                         FROM stg_a GROUP BY 1))))),
incoming AS (SELECT * FROM (SELECT date_sk, total_invites, total_messages, acceptance_rate, reply_rate, ghosting_rate,
        rolling_7d_acceptance_avg, rolling_7d_acceptance_std, z AS z_score_acceptance,
        CAST(CASE WHEN z < -2.0 THEN 85 WHEN z < -1.0 THEN 50 ELSE 15 END AS INTEGER) AS composite_risk_score,
        CAST(CASE WHEN z < -2.0 THEN 15 WHEN z < -1.0 THEN 25 ELSE 30 END AS INTEGER) AS recommended_invite_limit,
        CAST(CASE WHEN z < -2.0 THEN 25 WHEN z < -1.0 THEN 40 ELSE 60 END AS INTEGER) AS recommended_message_limit,
        CASE WHEN z < -2.0 THEN 'CRITICAL: Acceptance Collapse' WHEN z < -1.0 THEN 'WARNING: Elevated Risk'
             ELSE 'HEALTHY' END AS risk_status
 FROM (SELECT date_sk, invites AS total_invites, messages AS total_messages, coalesce(ar, 0.0) AS acceptance_rate,
              coalesce(rr, 0.0) AS reply_rate, coalesce(gr, 0.0) AS ghosting_rate, coalesce(m, 0.0) AS rolling_7d_acceptance_avg,
              CAST(0.15 AS DOUBLE) AS rolling_7d_acceptance_std,
              CASE WHEN m IS NULL THEN 0.0 ELSE (ar - m) / CAST(0.15 AS DOUBLE) END AS z
       FROM (SELECT *, avg(ar) OVER (ORDER BY date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m
             FROM (SELECT date_sk, invites, messages, CAST(accepts AS DOUBLE) / NULLIF(invites, 0) AS ar,
                          CAST(replies AS DOUBLE) / NULLIF(messages, 0) AS rr, CAST(ghosted AS DOUBLE) / NULLIF(messages, 0) AS gr
                   FROM (SELECT CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_sk,
                                CAST(count(*) FILTER (WHERE event_type = 'INVITE_SENT') AS BIGINT) AS invites,
                                CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
                                CAST(count(*) FILTER (WHERE event_type = 'MESSAGE_SENT') AS BIGINT) AS messages,
                                CAST(count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies,
                                CAST(count(*) FILTER (WHERE event_type = 'GHOSTED') AS BIGINT) AS ghosted
                         FROM stg GROUP BY 1))))) WHERE date_sk >= 20251101)
SELECT * FROM stored WHERE date_sk NOT IN (SELECT date_sk FROM incoming)
UNION ALL SELECT * FROM incoming
