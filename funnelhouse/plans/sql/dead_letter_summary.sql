, days AS (SELECT CAST(landed_at AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS landed FROM feed_r GROUP BY 1)
SELECT CAST(r.landed_at AS DATE) AS landed_date, r.reason, CAST(count(*) AS BIGINT) AS rejected, d.landed,
       CAST(count(*) AS DOUBLE) / d.landed AS share
FROM feed_r r JOIN days d ON CAST(r.landed_at AS DATE) = d.landed_date
WHERE r.reason IS NOT NULL GROUP BY 1, 2, d.landed
