SELECT avg(acceptance_rate) AS overall_acceptance_mean, CAST(count(*) AS BIGINT) AS days,
       CAST(count(acceptance_rate) AS BIGINT) AS days_with_rate FROM daily_r
