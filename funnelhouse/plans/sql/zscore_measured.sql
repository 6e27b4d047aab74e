SELECT date_sk, acceptance_rate, rolling_mean, rolling_std,
       CASE WHEN rolling_std <> 0 THEN (acceptance_rate - rolling_mean) / rolling_std END AS z_score
FROM (SELECT date_sk, acceptance_rate, avg(acceptance_rate) OVER w AS rolling_mean, stddev_samp(acceptance_rate) OVER w AS rolling_std
      FROM daily_r WINDOW w AS (ORDER BY date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
