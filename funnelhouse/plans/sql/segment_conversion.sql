, inv AS (
    SELECT f.lead_sk, arg_min(a.target_segment, (f.event_timestamp, f.event_id)) AS target_segment
    FROM fact f JOIN event_versions a ON f.event_id = a.event_id
    WHERE f.event_type = 'INVITE_SENT' AND f.lead_sk IS NOT NULL GROUP BY f.lead_sk),
outcomes AS (
    SELECT lead_sk, count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') > 0 AS acc,
           count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') > 0 AS rep,
           count(*) FILTER (WHERE event_type = 'GHOSTED') > 0 AS gh
    FROM fact WHERE lead_sk IS NOT NULL GROUP BY lead_sk)
SELECT i.target_segment, CAST(count(*) AS BIGINT) AS leads, CAST(count(*) FILTER (WHERE o.acc) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE o.rep) AS BIGINT) AS replied, CAST(count(*) FILTER (WHERE o.gh) AS BIGINT) AS ghosted,
       CAST(count(*) FILTER (WHERE o.acc) AS DOUBLE) / count(*) AS accept_rate,
       CAST(count(*) FILTER (WHERE o.rep) AS DOUBLE) / count(*) AS reply_rate
FROM inv i LEFT JOIN outcomes o ON i.lead_sk = o.lead_sk GROUP BY i.target_segment
