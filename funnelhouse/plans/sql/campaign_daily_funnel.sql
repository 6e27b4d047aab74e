SELECT campaign_sk, date_sk, CAST(count(DISTINCT lead_sk) AS BIGINT) AS leads,
       CAST(count(*) FILTER (WHERE event_type = 'INVITE_SENT') AS BIGINT) AS invites,
       CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
       CAST(count(*) FILTER (WHERE event_type = 'MESSAGE_SENT') AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies,
       CAST(count(*) FILTER (WHERE event_type = 'GHOSTED') AS BIGINT) AS ghosted,
       CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE event_type = 'INVITE_SENT'), 0) AS acceptance_rate,
       CAST(count(*) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE event_type = 'MESSAGE_SENT'), 0) AS reply_rate
FROM fact GROUP BY campaign_sk, date_sk
