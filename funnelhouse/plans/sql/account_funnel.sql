SELECT agent_sk, invited, accepted, messaged, replied, ghosted,
       CAST(accepted AS DOUBLE) / NULLIF(invited, 0) AS accept_conversion,
       CAST(messaged AS DOUBLE) / NULLIF(accepted, 0) AS message_conversion,
       CAST(replied AS DOUBLE) / NULLIF(messaged, 0) AS reply_conversion,
       CAST(ghosted AS DOUBLE) / NULLIF(messaged, 0) AS ghost_share
FROM (SELECT agent_sk,
             CAST(count(DISTINCT lead_sk) FILTER (WHERE event_type = 'INVITE_SENT') AS BIGINT) AS invited,
             CAST(count(DISTINCT lead_sk) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepted,
             CAST(count(DISTINCT lead_sk) FILTER (WHERE event_type = 'MESSAGE_SENT') AS BIGINT) AS messaged,
             CAST(count(DISTINCT lead_sk) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS BIGINT) AS replied,
             CAST(count(DISTINCT lead_sk) FILTER (WHERE event_type = 'GHOSTED') AS BIGINT) AS ghosted
      FROM fact WHERE agent_sk IS NOT NULL AND lead_sk IS NOT NULL GROUP BY agent_sk)
