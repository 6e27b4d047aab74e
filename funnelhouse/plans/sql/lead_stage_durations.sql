SELECT lead_sk, invited_at, CAST(epoch_us(a) - epoch_us(invited_at) AS DOUBLE) / 3600000000.0 AS hours_to_accept, CAST(epoch_us(m) - epoch_us(invited_at) AS DOUBLE) / 3600000000.0 AS hours_to_message,
       CAST(epoch_us(r) - epoch_us(invited_at) AS DOUBLE) / 3600000000.0 AS hours_to_reply, CAST(epoch_us(g) - epoch_us(invited_at) AS DOUBLE) / 3600000000.0 AS hours_to_ghost
FROM (SELECT lead_sk, min(event_timestamp) FILTER (WHERE event_type = 'INVITE_SENT') AS invited_at,
             min(event_timestamp) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS a,
             min(event_timestamp) FILTER (WHERE event_type = 'MESSAGE_SENT') AS m,
             min(event_timestamp) FILTER (WHERE event_type = 'REPLY_RECEIVED') AS r,
             min(event_timestamp) FILTER (WHERE event_type = 'GHOSTED') AS g
      FROM fact WHERE lead_sk IS NOT NULL GROUP BY lead_sk)
WHERE invited_at IS NOT NULL
