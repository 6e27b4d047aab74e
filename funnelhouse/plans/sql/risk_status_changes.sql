SELECT agent_sk, date_sk, previous_date_sk, previous_status, risk_status, z_score_acceptance
FROM (SELECT *, lag(date_sk) OVER w AS previous_date_sk, lag(risk_status) OVER w AS previous_status
      FROM agent_risk WINDOW w AS (PARTITION BY agent_sk ORDER BY date_sk))
WHERE previous_status IS NOT NULL AND previous_status <> risk_status
