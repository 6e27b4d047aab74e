, known AS (SELECT * FROM fact WHERE event_timestamp < TIMESTAMP '2025-12-01 00:00:00' AND lead_sk IS NOT NULL),
invites AS (
    SELECT lead_sk, campaign_sk, event_timestamp AS invited_at
    FROM (SELECT *, row_number() OVER (PARTITION BY lead_sk ORDER BY event_timestamp, event_id) AS rn FROM known WHERE event_type = 'INVITE_SENT')
    WHERE rn = 1
),
leads AS (
    SELECT i.lead_sk, i.campaign_sk, (epoch_us(TIMESTAMP '2025-12-01 00:00:00') - epoch_us(i.invited_at)) // 86400000000 AS full_days,
           (epoch_us(min(a.event_timestamp)) - epoch_us(i.invited_at)) // 86400000000 AS taken
    FROM invites i LEFT JOIN known a ON a.lead_sk = i.lead_sk AND a.event_type = 'INVITE_ACCEPTED' AND a.event_timestamp >= i.invited_at
    GROUP BY i.lead_sk, i.campaign_sk, i.invited_at
),
open_days AS (
    SELECT campaign_sk, d.day, taken IS NOT NULL AND taken = d.day AS hit
    FROM leads, range(0, 100) d(day)
    WHERE d.day < full_days AND (taken IS NULL OR taken >= d.day)
),
curve AS (
    SELECT campaign_sk, CAST(day AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS open_invites, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS accepted
    FROM open_days GROUP BY 1, 2
)
SELECT *, 1 - product(1 - CAST(accepted AS DOUBLE) / open_invites) OVER (PARTITION BY campaign_sk ORDER BY day) AS accepted_share FROM curve
