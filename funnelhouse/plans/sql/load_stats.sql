, survivors AS (SELECT landing_file, line_no FROM stg)
SELECT r.landing_file, max(r.landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE r.reason IS NOT NULL) AS BIGINT) AS rows_rejected,
       CAST(count(s.line_no) AS BIGINT) AS rows_inserted,
       CAST(count(*) - count(*) FILTER (WHERE r.reason IS NOT NULL) - count(s.line_no) AS BIGINT) AS rows_repeated
FROM feed_r r LEFT JOIN survivors s ON r.landing_file = s.landing_file AND r.line_no = s.line_no
GROUP BY r.landing_file
