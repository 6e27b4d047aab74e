SELECT date_sk, invites AS total_invites, messages AS total_messages,
       coalesce(acceptance_rate, 0.0) AS acceptance_rate, coalesce(reply_rate, 0.0) AS reply_rate,
       coalesce(ghosting_rate, 0.0) AS ghosting_rate, coalesce(m, 0.0) AS rolling_7d_acceptance_avg,
       CAST(0.15 AS DOUBLE) AS rolling_7d_acceptance_std, z AS z_score_acceptance,
       CAST(CASE WHEN z < -2.0 THEN 85 WHEN z < -1.0 THEN 50 ELSE 15 END AS INTEGER) AS composite_risk_score,
       CAST(CASE WHEN z < -2.0 THEN 15 WHEN z < -1.0 THEN 25 ELSE 30 END AS INTEGER) AS recommended_invite_limit,
       CAST(CASE WHEN z < -2.0 THEN 25 WHEN z < -1.0 THEN 40 ELSE 60 END AS INTEGER) AS recommended_message_limit,
       CASE WHEN z < -2.0 THEN 'CRITICAL: Acceptance Collapse' WHEN z < -1.0 THEN 'WARNING: Elevated Risk'
            ELSE 'HEALTHY' END AS risk_status
FROM (SELECT *, CASE WHEN m IS NULL THEN 0.0 ELSE (acceptance_rate - m) / CAST(0.15 AS DOUBLE) END AS z FROM daily_z)
