, inv AS (SELECT lead_sk, min(event_timestamp) AS invited_at FROM fact
             WHERE event_type = 'INVITE_SENT' AND lead_sk IS NOT NULL GROUP BY lead_sk),
hits AS (SELECT i.lead_sk,
                count(*) FILTER (WHERE f.event_type = 'INVITE_ACCEPTED' AND f.event_timestamp >= i.invited_at
                                 AND f.event_timestamp <= i.invited_at + INTERVAL 7 DAYS) > 0 AS a7,
                count(*) FILTER (WHERE f.event_type = 'REPLY_RECEIVED' AND f.event_timestamp >= i.invited_at
                                 AND f.event_timestamp <= i.invited_at + INTERVAL 14 DAYS) > 0 AS r14
         FROM inv i LEFT JOIN fact f ON f.lead_sk = i.lead_sk GROUP BY i.lead_sk)
SELECT CAST(date_trunc('week', i.invited_at) AS DATE) AS cohort_week, CAST(count(*) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE h.a7) AS BIGINT) AS accepted_7d, CAST(count(*) FILTER (WHERE h.r14) AS BIGINT) AS replied_14d,
       CAST(count(*) FILTER (WHERE h.a7) AS DOUBLE) / count(*) AS accept_rate_7d,
       CAST(count(*) FILTER (WHERE h.r14) AS DOUBLE) / count(*) AS reply_rate_14d
FROM inv i JOIN hits h ON i.lead_sk = h.lead_sk GROUP BY 1
