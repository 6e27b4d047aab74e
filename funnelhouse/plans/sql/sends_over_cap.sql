, sends AS (
    SELECT f.event_id, a.agent_id, f.event_type, f.event_timestamp, date_trunc('day', f.event_timestamp) AS day,
           row_number() OVER (PARTITION BY f.agent_sk, f.event_type, CAST(f.event_timestamp AS DATE)
                              ORDER BY f.event_timestamp, f.event_id) AS send_no
    FROM fact f JOIN dim_agent a ON f.agent_sk = a.agent_sk
    WHERE f.event_type IN ('INVITE_SENT', 'MESSAGE_SENT')
),
capped AS (
    SELECT s.*, l.daily_limit,
           row_number() OVER (PARTITION BY s.event_id ORDER BY l.valid_from DESC, l.daily_limit) AS rn
    FROM sends s JOIN agent_limits l
      ON l.agent_id = s.agent_id AND l.limit_type = CASE s.event_type WHEN 'INVITE_SENT' THEN 'invite' ELSE 'message' END
     AND l.valid_from <= s.day AND (l.valid_to IS NULL OR s.day < l.valid_to)
    WHERE l.daily_limit IS NOT NULL
)
SELECT event_id, agent_id, event_type, event_timestamp, send_no, daily_limit
FROM capped WHERE rn = 1 AND send_no > daily_limit
