SELECT agent_sk, date_sk, lag(date_sk) OVER w AS advised_on, total_invites AS invites, total_messages AS messages,
       lag(recommended_invite_limit) OVER w AS invite_limit, lag(recommended_message_limit) OVER w AS message_limit,
       total_invites > lag(recommended_invite_limit) OVER w AS over_invite_limit,
       total_messages > lag(recommended_message_limit) OVER w AS over_message_limit
FROM agent_risk
WINDOW w AS (PARTITION BY agent_sk ORDER BY date_sk)
