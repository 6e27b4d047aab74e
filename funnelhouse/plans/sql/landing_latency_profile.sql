, d AS (SELECT landed_at,
        CAST(epoch_us(landed_at) - epoch_us(event_time) AS DOUBLE) / 3600000000.0 AS delay
    FROM feed_r WHERE event_time IS NOT NULL)
SELECT CAST(landed_at AS DATE) AS landed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS late_24h,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS ahead, max(delay) AS max_delay_hours
FROM d GROUP BY 1
