, cp AS (
    SELECT f.campaign_sk, CAST(count(DISTINCT f.lead_sk) AS BIGINT) AS leads,
           CAST(count(*) FILTER (WHERE f.event_type = 'INVITE_SENT') AS BIGINT) AS invites,
           CAST(count(*) FILTER (WHERE f.event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
           CAST(count(*) FILTER (WHERE f.event_type = 'MESSAGE_SENT') AS BIGINT) AS messages,
           CAST(count(*) FILTER (WHERE f.event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies
    FROM fact f WHERE f.campaign_sk IS NOT NULL GROUP BY f.campaign_sk)
SELECT cp.campaign_sk, d.campaign_id, c.campaign_name, c.status, leads, invites, accepts, messages, replies,
       CAST(replies AS DOUBLE) / NULLIF(invites, 0) AS replies_per_invite,
       CAST(replies AS DOUBLE) / NULLIF(messages, 0) AS replies_per_message
FROM cp LEFT JOIN dim_campaign d ON cp.campaign_sk = d.campaign_sk LEFT JOIN campaigns c ON d.campaign_id = c.campaign_id
