SELECT date_sk, acceptance_rate, m AS rolling_7d_acceptance_avg,
       CAST(count(*) OVER w AS INTEGER) AS rows_in_frame, CAST(count(acceptance_rate) OVER w AS INTEGER) AS rates_in_frame
FROM daily_z WINDOW w AS (ORDER BY date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
