SELECT s.campaign_id, 'UNREGISTERED' AS kind, CAST(count(*) AS BIGINT) AS events
FROM stg s WHERE s.campaign_id IS NOT NULL AND s.campaign_id NOT IN (SELECT campaign_id FROM campaigns)
GROUP BY s.campaign_id
UNION ALL
SELECT campaign_id, 'IDLE' AS kind, CAST(0 AS BIGINT) AS events FROM campaigns
WHERE status = 'ACTIVE' AND campaign_id NOT IN (SELECT campaign_id FROM stg WHERE campaign_id IS NOT NULL)
