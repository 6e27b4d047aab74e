, first_lines AS (
    SELECT landing_file, count(*) AS n
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, landing_file, line_no) AS rn
          FROM feed_r WHERE reason IS NULL)
    WHERE rn = 1 GROUP BY 1
)
SELECT r.landing_file, min(r.landed_at) AS landed_at, min(s.run_id) AS run_id, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(r.reason) AS BIGINT) AS rows_rejected, CAST(coalesce(max(f.n), 0) AS BIGINT) AS rows_inserted,
       min(r.event_time) AS first_event_time, max(r.event_time) AS last_event_time
FROM replay_rows r JOIN replay_runs s ON s.k = r.k_file LEFT JOIN first_lines f ON f.landing_file = r.landing_file
GROUP BY r.landing_file
