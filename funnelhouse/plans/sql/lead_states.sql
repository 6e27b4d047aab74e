SELECT lead_sk, event_type AS state, stage, event_timestamp AS reached_at, event_id
FROM (SELECT *, row_number() OVER (PARTITION BY lead_sk ORDER BY stage DESC, event_timestamp DESC, event_id DESC) AS rn
      FROM (SELECT *, CAST(CASE event_type WHEN 'INVITE_SENT' THEN 1 WHEN 'INVITE_ACCEPTED' THEN 2 WHEN 'MESSAGE_SENT' THEN 3
                             WHEN 'REPLY_RECEIVED' THEN 4 WHEN 'GHOSTED' THEN 4 END AS INTEGER) AS stage
            FROM fact WHERE lead_sk IS NOT NULL) WHERE stage IS NOT NULL)
WHERE rn = 1
