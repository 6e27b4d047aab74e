SELECT agent_sk, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM (SELECT agent_sk, d, d - CAST(row_number() OVER (PARTITION BY agent_sk ORDER BY d) AS INTEGER) AS island
      FROM (SELECT agent_sk, CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS d
            FROM agent_risk WHERE risk_status = 'CRITICAL: Acceptance Collapse'))
GROUP BY agent_sk, island
