SELECT a.agent_sk, a.date_sk, a.invites, a.messages, d.daily_invite_limit AS invite_limit,
       d.daily_message_limit AS message_limit, a.invites > d.daily_invite_limit AS over_invite_limit,
       a.messages > d.daily_message_limit AS over_message_limit,
       CAST(a.invites AS DOUBLE) / NULLIF(d.daily_invite_limit, 0) AS invite_usage
FROM agent_daily a LEFT JOIN dim_agent d ON a.agent_sk = d.agent_sk
