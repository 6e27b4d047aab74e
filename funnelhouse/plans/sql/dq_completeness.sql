SELECT total_records, bad_records, greatest(0.0, 100.0 * (1.0 - CAST(bad_records AS DOUBLE) / total_records)) AS score
FROM (SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(count(*) FILTER (WHERE lead_sk IS NULL OR campaign_sk IS NULL) AS BIGINT) AS bad_records FROM fact)
WHERE total_records > 0
