, states AS (
    SELECT lead_sk, agent_sk, event_type, event_timestamp
    FROM (SELECT *, row_number() OVER (PARTITION BY lead_sk ORDER BY stage DESC, event_timestamp DESC, event_id DESC) AS rn
          FROM (SELECT *, CASE event_type WHEN 'INVITE_SENT' THEN 1 WHEN 'INVITE_ACCEPTED' THEN 2 WHEN 'MESSAGE_SENT' THEN 3
                               WHEN 'REPLY_RECEIVED' THEN 4 WHEN 'GHOSTED' THEN 4 END AS stage
                FROM fact WHERE lead_sk IS NOT NULL AND event_timestamp < TIMESTAMP '2025-12-01 00:00:00')
          WHERE stage IS NOT NULL)
    WHERE rn = 1
),
advice AS (
    SELECT agent_sk, arg_max(recommended_message_limit, date_sk) AS recommended
    FROM agent_risk WHERE date_sk < 20251201 GROUP BY 1
),
waiting AS (
    SELECT r.agent_id, l.lead_id, s.event_timestamp AS waiting_since,
           CAST(CASE WHEN r.daily_message_limit < d.recommended THEN r.daily_message_limit ELSE d.recommended END AS INTEGER) AS message_limit,
           CAST(row_number() OVER (PARTITION BY s.agent_sk ORDER BY s.event_timestamp, l.lead_id) AS INTEGER) AS position
    FROM states s JOIN dim_lead l ON s.lead_sk = l.lead_sk JOIN dim_agent a ON s.agent_sk = a.agent_sk
    JOIN agent_accounts r ON r.agent_id = a.agent_id AND r.is_active JOIN advice d ON d.agent_sk = s.agent_sk
    WHERE s.event_type = 'INVITE_ACCEPTED'
)
SELECT agent_id, position, lead_id, waiting_since, message_limit FROM waiting WHERE position <= message_limit
