SELECT date_sk, acceptance_rate, rolling_mean, z AS z_score,
       CASE WHEN z < -2.0 THEN 'CRITICAL: Acceptance Collapse' WHEN z < -1.0 THEN 'WARNING: Elevated Risk' ELSE 'HEALTHY' END AS risk_status
FROM (SELECT *, CASE WHEN rolling_mean IS NULL THEN 0.0 ELSE (acceptance_rate - rolling_mean) / CAST(0.15 AS DOUBLE) END AS z
      FROM (SELECT date_sk, acceptance_rate, avg(acceptance_rate) OVER (ORDER BY strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')
                   RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_mean FROM daily_r))
