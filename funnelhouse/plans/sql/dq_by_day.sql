SELECT date_sk, total_records, s_u AS score_uniqueness, s_c AS score_completeness, s_v AS score_validity,
       s_t AS score_timeliness, s_r AS score_referential_integrity,
       s_u * 0.25 + s_r * 0.25 + s_v * 0.20 + s_c * 0.20 + s_t * 0.10 AS composite_score,
       CASE WHEN s_u * 0.25 + s_r * 0.25 + s_v * 0.20 + s_c * 0.20 + s_t * 0.10 >= 95.0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT date_sk, total_records,
           greatest(0.0, 100.0 * (1.0 - CAST(b_u AS DOUBLE) / total_records)) AS s_u,
           greatest(0.0, 100.0 * (1.0 - CAST(b_c AS DOUBLE) / total_records)) AS s_c,
           greatest(0.0, 100.0 * (1.0 - CAST(b_v AS DOUBLE) / total_records)) AS s_v,
           greatest(0.0, 100.0 * (1.0 - CAST(b_t AS DOUBLE) / total_records)) AS s_t,
           greatest(0.0, 100.0 * (1.0 - CAST(b_r AS DOUBLE) / total_records)) AS s_r
    FROM (
        SELECT f.date_sk AS date_sk, CAST(count(*) AS BIGINT) AS total_records,
               count(f.event_id) - count(DISTINCT f.event_id) AS b_u,
               count(*) FILTER (WHERE f.lead_sk IS NULL OR f.campaign_sk IS NULL) AS b_c,
               count(*) FILTER (WHERE f.event_type IS NOT NULL AND f.event_type NOT IN
                   ('INVITE_SENT', 'INVITE_ACCEPTED', 'MESSAGE_SENT', 'REPLY_RECEIVED', 'GHOSTED')) AS b_v,
               count(*) FILTER (WHERE f.event_timestamp > TIMESTAMP '2025-12-01 00:00:00') AS b_t,
               count(*) FILTER (WHERE k.lead_sk IS NULL) AS b_r
        FROM fact f LEFT JOIN (SELECT DISTINCT lead_sk FROM dim_lead) k ON f.lead_sk = k.lead_sk
        GROUP BY f.date_sk) WHERE total_records > 0)
