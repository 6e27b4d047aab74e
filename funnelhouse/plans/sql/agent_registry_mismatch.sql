SELECT s.agent_id, 'UNREGISTERED' AS kind, CAST(count(*) AS BIGINT) AS events
FROM stg s WHERE s.agent_id IS NOT NULL AND s.agent_id NOT IN (SELECT agent_id FROM agent_accounts)
GROUP BY s.agent_id
UNION ALL
SELECT agent_id, 'SILENT' AS kind, CAST(0 AS BIGINT) AS events FROM agent_accounts
WHERE is_active AND agent_id NOT IN (SELECT agent_id FROM stg WHERE agent_id IS NOT NULL)
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS agent_id, 'MISSING' AS kind, CAST(count(*) AS BIGINT) AS events
FROM stg WHERE agent_id IS NULL HAVING count(*) > 0
