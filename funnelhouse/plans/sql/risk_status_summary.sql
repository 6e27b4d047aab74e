SELECT agent_sk, risk_status, CAST(count(*) AS BIGINT) AS days FROM agent_risk GROUP BY agent_sk, risk_status
UNION ALL
SELECT CAST(NULL AS BIGINT) AS agent_sk, risk_status, CAST(count(*) AS BIGINT) AS days FROM agent_risk GROUP BY risk_status
