SELECT * FROM agent_risk
