SELECT date_sk, acceptance_rate, m AS rolling_7d_acceptance_avg,
       CASE WHEN m IS NULL THEN 0.0 ELSE (acceptance_rate - m) / CAST(0.15 AS DOUBLE) END AS z_score_acceptance FROM daily_z
