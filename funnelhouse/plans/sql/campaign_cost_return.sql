, figures AS (
    SELECT campaign_id, amount_cents, currency
    FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id, day ORDER BY recorded_at DESC, amount_cents DESC, currency DESC) AS rn
          FROM (SELECT campaign_id, CAST(spend_day AS DATE) AS day, amount_cents, upper(trim(currency, ' ')) AS currency, recorded_at
                FROM campaign_spend)
          WHERE day IS NOT NULL AND amount_cents IS NOT NULL AND currency <> '')
    WHERE rn = 1
),
totals AS (
    SELECT *, count(*) OVER (PARTITION BY campaign_id) AS currencies
    FROM (SELECT campaign_id, currency, CAST(sum(amount_cents) AS BIGINT) AS spend_cents FROM figures GROUP BY 1, 2)
),
outcomes AS (
    SELECT c.campaign_id, CAST(count(*) FILTER (WHERE f.event_type = 'INVITE_ACCEPTED') AS BIGINT) AS accepts,
           CAST(count(*) FILTER (WHERE f.event_type = 'REPLY_RECEIVED') AS BIGINT) AS replies
    FROM fact f JOIN dim_campaign c ON f.campaign_sk = c.campaign_sk GROUP BY 1
)
SELECT t.campaign_id, t.currency, r.campaign_name, t.spend_cents, coalesce(o.accepts, 0) AS accepts, coalesce(o.replies, 0) AS replies,
       CASE WHEN t.spend_cents > 0 AND currencies = 1 THEN coalesce(o.accepts, 0) / (t.spend_cents / 100.0::DOUBLE) END AS accepts_per_unit,
       CASE WHEN t.spend_cents > 0 AND currencies = 1 THEN coalesce(o.replies, 0) / (t.spend_cents / 100.0::DOUBLE) END AS replies_per_unit
FROM totals t LEFT JOIN outcomes o ON t.campaign_id = o.campaign_id LEFT JOIN campaigns r ON t.campaign_id = r.campaign_id
