SELECT agent_sk, date_sk, activity, baseline_mean, baseline_std, z AS z_score,
       CAST(CASE WHEN z > 2.0 THEN 85 WHEN z > 1.0 THEN 50 ELSE 15 END AS INTEGER) AS risk_score,
       CAST(CASE WHEN z > 2.0 THEN 15 WHEN z > 1.0 THEN 25 ELSE 30 END AS INTEGER) AS recommended_invite_limit,
       CAST(CASE WHEN z > 2.0 THEN 25 WHEN z > 1.0 THEN 40 ELSE 60 END AS INTEGER) AS recommended_message_limit
FROM (SELECT *, CASE WHEN baseline_std <> 0 THEN (activity - baseline_mean) / baseline_std END AS z
      FROM (SELECT agent_sk, date_sk, invites + messages AS activity,
                   avg(invites + messages) OVER w AS baseline_mean, stddev_samp(invites + messages) OVER w AS baseline_std
            FROM agent_daily WINDOW w AS (PARTITION BY agent_sk ORDER BY date_sk ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)))
