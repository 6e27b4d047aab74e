-- Shared definitions over the raw tables: validated feed, default staging
-- (one full load from an empty state), dimensions and the event fact.
feed_v AS (
    SELECT f.*,
           CASE WHEN regexp_full_match(f.event_timestamp,
                         '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                     AND strftime(try_cast(f.event_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                         = substr(f.event_timestamp, 1, 19)
                THEN try_cast(f.event_timestamp AS TIMESTAMP) END AS event_time
    FROM outreach_feed f
),
feed_r AS (
    SELECT *,
           CASE WHEN trailing_fields IS NOT NULL THEN 'Malformed row'
                WHEN lead_id IS NULL OR lead_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan',
                                                    'None', 'n/a', '#N/A', '<NA>') THEN 'Missing lead_id'
                WHEN event_id IS NULL OR event_id = '' THEN 'Missing event_id'
                WHEN event_time IS NULL THEN 'Invalid event_timestamp' END AS reason
    FROM feed_v
),
stg AS (
    SELECT event_id, event_time AS event_timestamp, lead_id, campaign_id, event_type, agent_id,
           'run-0001' AS run_id, TIMESTAMP '2025-12-01 00:00:00' AS ingested_at,
           landing_file, line_no, landed_at
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                       ORDER BY landed_at, landing_file, line_no) AS rn
          FROM feed_r WHERE reason IS NULL)
    WHERE rn = 1
),
dim_agent AS (
    SELECT row_number() OVER (ORDER BY agent_id) AS agent_sk, agent_id, agent_name, account_age_tier,
           daily_invite_limit, daily_message_limit
    FROM agent_accounts
),
dim_campaign AS (
    SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_sk, campaign_id,
           campaign_id AS campaign_name, 'ACTIVE' AS status
    FROM (SELECT DISTINCT campaign_id FROM stg WHERE campaign_id IS NOT NULL)
),
dim_lead AS (
    SELECT row_number() OVER (ORDER BY valid_from, lead_id) AS lead_sk, lead_id,
           'Unknown' AS target_segment, valid_from, TIMESTAMP '9999-12-31 23:59:59' AS valid_to,
           TRUE AS is_current
    FROM (SELECT lead_id, min(event_timestamp) AS valid_from FROM stg GROUP BY lead_id)
),
fact AS (
    SELECT row_number() OVER (ORDER BY s.event_timestamp, s.event_id) AS event_sk, s.event_id,
           CAST(strftime(s.event_timestamp, '%Y%m%d') AS INTEGER) AS date_sk,
           l.lead_sk, c.campaign_sk, a.agent_sk, s.event_type, s.event_timestamp
    FROM stg s
    LEFT JOIN dim_lead l ON s.lead_id = l.lead_id
    LEFT JOIN dim_campaign c ON s.campaign_id = c.campaign_id
    LEFT JOIN dim_agent a ON s.agent_id = a.agent_id
),
daily AS (
    SELECT date_sk,
           CAST(count(*) FILTER (WHERE event_type = 'INVITE_SENT') AS BIGINT) AS invites,
           CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
           CAST(count(*) FILTER (WHERE event_type = 'MESSAGE_SENT') AS BIGINT) AS messages,
           CAST(count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies,
           CAST(count(*) FILTER (WHERE event_type = 'GHOSTED') AS BIGINT) AS ghosted,
           CAST(count(*) AS BIGINT) AS all_rows
    FROM fact GROUP BY date_sk
),
daily_r AS (
    SELECT *, CAST(accepts AS DOUBLE) / NULLIF(invites, 0) AS acceptance_rate,
           CAST(replies AS DOUBLE) / NULLIF(messages, 0) AS reply_rate,
           CAST(ghosted AS DOUBLE) / NULLIF(messages, 0) AS ghosting_rate
    FROM daily
),
daily_z AS (
    SELECT *, avg(acceptance_rate) OVER (ORDER BY date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m
    FROM daily_r
),
agent_daily AS (
    SELECT agent_sk, date_sk,
           CAST(count(*) FILTER (WHERE event_type = 'INVITE_SENT') AS BIGINT) AS invites,
           CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
           CAST(count(*) FILTER (WHERE event_type = 'MESSAGE_SENT') AS BIGINT) AS messages,
           CAST(count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies,
           CAST(count(*) FILTER (WHERE event_type = 'GHOSTED') AS BIGINT) AS ghosted
    FROM fact WHERE agent_sk IS NOT NULL GROUP BY agent_sk, date_sk
),
agent_z AS (
    SELECT *, avg(acceptance_rate) OVER (PARTITION BY agent_sk ORDER BY date_sk
                                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m
    FROM (SELECT *, CAST(accepts AS DOUBLE) / NULLIF(invites, 0) AS acceptance_rate,
                 CAST(replies AS DOUBLE) / NULLIF(messages, 0) AS reply_rate,
                 CAST(ghosted AS DOUBLE) / NULLIF(messages, 0) AS ghosting_rate
          FROM agent_daily)
),
agent_risk AS (
    SELECT agent_sk, date_sk, invites AS total_invites, messages AS total_messages,
           coalesce(acceptance_rate, 0.0) AS acceptance_rate, coalesce(reply_rate, 0.0) AS reply_rate,
           coalesce(ghosting_rate, 0.0) AS ghosting_rate,
           coalesce(m, 0.0) AS rolling_7d_acceptance_avg, CAST(0.15 AS DOUBLE) AS rolling_7d_acceptance_std,
           z AS z_score_acceptance,
           CAST(CASE WHEN z < -2.0 THEN 85 WHEN z < -1.0 THEN 50 ELSE 15 END AS INTEGER) AS composite_risk_score,
           CAST(CASE WHEN z < -2.0 THEN 15 WHEN z < -1.0 THEN 25 ELSE 30 END AS INTEGER) AS recommended_invite_limit,
           CAST(CASE WHEN z < -2.0 THEN 25 WHEN z < -1.0 THEN 40 ELSE 60 END AS INTEGER) AS recommended_message_limit,
           CASE WHEN z < -2.0 THEN 'CRITICAL: Acceptance Collapse'
                WHEN z < -1.0 THEN 'WARNING: Elevated Risk' ELSE 'HEALTHY' END AS risk_status
    FROM (SELECT *, CASE WHEN m IS NULL THEN 0.0
                         ELSE (acceptance_rate - m) / CAST(0.15 AS DOUBLE) END AS z FROM agent_z)
),
scd_base AS (SELECT lead_sk, lead_id, valid_from AS base_from FROM dim_lead),
scd_winners AS (
    SELECT lead_id, greatest(changed_at, base_from) AS valid_from,
           arg_max(target_segment, (recorded_at, target_segment)) AS target_segment
    FROM (SELECT DISTINCT c.lead_id, c.target_segment, c.changed_at, c.source, c.recorded_at, b.base_from
          FROM segment_changes c JOIN scd_base b ON c.lead_id = b.lead_id
          WHERE c.target_segment IS NOT NULL AND c.changed_at IS NOT NULL)
    GROUP BY 1, 2
),
scd_kept AS (
    SELECT * FROM (
        SELECT *, lag(target_segment) OVER (PARTITION BY lead_id ORDER BY valid_from) AS prev
        FROM (SELECT * FROM (
                  SELECT *, row_number() OVER (PARTITION BY lead_id, valid_from ORDER BY is_change DESC) AS rn
                  FROM (SELECT lead_id, base_from AS valid_from, 'Unknown' AS target_segment, 0 AS is_change FROM scd_base
                        UNION ALL SELECT lead_id, valid_from, target_segment, 1 FROM scd_winners))
              WHERE rn = 1))
    WHERE prev IS NULL OR prev <> target_segment
),
scd_versions AS (
    SELECT k.lead_id, k.target_segment, k.valid_from,
           coalesce(lead(k.valid_from) OVER w, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
           lead(k.valid_from) OVER w IS NULL AS is_current, b.lead_sk AS base_sk
    FROM scd_kept k LEFT JOIN dim_lead b ON k.lead_id = b.lead_id AND k.valid_from = b.valid_from
    WINDOW w AS (PARTITION BY k.lead_id ORDER BY k.valid_from)
),
scd AS (
    SELECT CASE WHEN base_sk IS NOT NULL THEN base_sk
                ELSE (SELECT max(lead_sk) FROM dim_lead)
                     + row_number() OVER (PARTITION BY base_sk IS NULL ORDER BY valid_from, lead_id) END AS lead_sk,
           lead_id, target_segment, valid_from, valid_to, is_current
    FROM scd_versions
),
event_versions AS (
    SELECT f.event_id, f.event_timestamp, l.lead_id, v.lead_sk AS lead_version_sk, v.target_segment
    FROM fact f
    LEFT JOIN dim_lead l ON f.lead_sk = l.lead_sk
    LEFT JOIN scd v ON v.lead_id = l.lead_id AND v.valid_from <= f.event_timestamp AND f.event_timestamp < v.valid_to
),
replay_runs AS (
    SELECT k, TIMESTAMP '2025-09-02 00:00:00' + (k - 1) * INTERVAL 1 DAY AS cutoff,
           'day-' || strftime(TIMESTAMP '2025-09-02 00:00:00' + (k - 1) * INTERVAL 1 DAY, '%Y%m%d') AS run_id
    FROM (SELECT max(landed_at) AS last FROM outreach_feed) b,
         range(1, CAST(greatest(0, ceil((epoch_us(b.last) - epoch_us(TIMESTAMP '2025-09-02 00:00:00')) / 86400000000.0)) AS BIGINT) + 2) t(k)
),
replay_rows AS (
    SELECT *, CAST(CASE WHEN landed_at <= TIMESTAMP '2025-09-02 00:00:00' THEN 1
                        ELSE (epoch_us(landed_at) - epoch_us(TIMESTAMP '2025-09-02 00:00:00') + 86400000000 - 1)
                             // 86400000000 + 1 END AS BIGINT) AS k_file
    FROM feed_r
),
replay_marks AS (
    SELECT r.k, r.cutoff, r.run_id,
           coalesce(max(m.newest) OVER (ORDER BY r.k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    TIMESTAMP '1970-01-01 00:00:00') AS watermark_before,
           greatest(TIMESTAMP '1970-01-01 00:00:00',
                    coalesce(max(m.newest) OVER (ORDER BY r.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                             TIMESTAMP '1970-01-01 00:00:00')) AS watermark_after
    FROM replay_runs r
    LEFT JOIN (SELECT k_file, max(event_time) AS newest FROM replay_rows WHERE reason IS NULL GROUP BY k_file) m
           ON m.k_file = r.k
),
replay_stg AS (
    SELECT event_id, event_time AS event_timestamp, lead_id, campaign_id, event_type, agent_id,
           m.run_id, m.cutoff AS ingested_at, m.k
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, landing_file, line_no) AS rn
          FROM replay_rows r JOIN replay_marks m2 ON m2.k = r.k_file
          WHERE r.reason IS NULL AND r.event_time > m2.watermark_before) x
    JOIN replay_marks m ON m.k = x.k_file
    WHERE rn = 1
)
