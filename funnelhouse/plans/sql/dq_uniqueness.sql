SELECT * FROM (
    SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(count(event_id) - count(DISTINCT event_id) AS BIGINT) AS bad_records,
           greatest(0.0, 100.0 * (1.0 - CAST(count(event_id) - count(DISTINCT event_id) AS DOUBLE) / count(*))) AS score
    FROM feed_r WHERE reason IS NULL) WHERE total_records > 0
