, reads AS (
    SELECT m.k, CAST(count(r.k_file) AS BIGINT) AS rows_read,
           CAST(count(r.k_file) FILTER (WHERE r.reason IS NOT NULL) AS BIGINT) AS rows_rejected
    FROM replay_marks m LEFT JOIN replay_rows r
      ON r.k_file <= m.k AND (r.event_time IS NULL OR r.event_time > m.watermark_before)
    GROUP BY m.k),
ins AS (SELECT k, CAST(count(*) AS BIGINT) AS rows_inserted FROM replay_stg GROUP BY k)
SELECT m.run_id, m.cutoff, m.watermark_before, m.watermark_after, r.rows_read,
       coalesce(i.rows_inserted, CAST(0 AS BIGINT)) AS rows_inserted, r.rows_rejected,
       m.watermark_after > m.cutoff AS ahead_of_cutoff
FROM replay_marks m JOIN reads r ON m.k = r.k LEFT JOIN ins i ON m.k = i.k
