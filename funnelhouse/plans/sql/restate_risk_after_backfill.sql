, a_rows AS (SELECT * FROM feed_r WHERE landed_at <= TIMESTAMP '2025-10-15 00:00:00'),
wa AS (SELECT coalesce(max(event_time) FILTER (WHERE reason IS NULL), TIMESTAMP '1970-01-01 00:00:00') AS w FROM a_rows),
early AS (SELECT event_id, event_time, event_type
          FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, landing_file, line_no) AS rn
                FROM a_rows WHERE reason IS NULL AND event_time > TIMESTAMP '1970-01-01 00:00:00') WHERE rn = 1),
loaded AS (SELECT * FROM early UNION ALL
           SELECT event_id, event_time, event_type
           FROM (SELECT f.*, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, landing_file, line_no) AS rn
                 FROM feed_r f, wa WHERE f.reason IS NULL AND f.event_time > wa.w)
           WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM early)),
added AS (SELECT event_id, event_timestamp AS event_time, event_type FROM stg WHERE event_id NOT IN (SELECT event_id FROM loaded)),
sides AS (SELECT 'before' AS side, false AS is_new, * FROM loaded UNION ALL SELECT 'after', false, * FROM loaded
          UNION ALL SELECT 'after', true, * FROM added),
days AS (SELECT side, CAST(strftime(event_time, '%Y%m%d') AS INTEGER) AS date_sk, count(*) FILTER (WHERE is_new) AS added,
                count(*) FILTER (WHERE event_type = 'INVITE_SENT') AS invites,
                CAST(count(*) FILTER (WHERE event_type = 'INVITE_ACCEPTED') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE event_type = 'INVITE_SENT'), 0) AS r
         FROM sides GROUP BY 1, 2),
means AS (SELECT *, avg(r) OVER (PARTITION BY side ORDER BY date_sk ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m FROM days),
scored AS (SELECT *, CASE WHEN m IS NULL THEN 0.0 ELSE (r - m) / CAST(0.15 AS DOUBLE) END AS z FROM means),
banded AS (SELECT *, CASE WHEN z < -2.0 THEN 'CRITICAL: Acceptance Collapse' WHEN z < -1.0 THEN 'WARNING: Elevated Risk' ELSE 'HEALTHY' END AS status FROM scored)
SELECT a.date_sk, CAST(a.added AS BIGINT) AS events_added, CAST(b.invites AS BIGINT) AS invites_before, CAST(a.invites AS BIGINT) AS invites_after,
       b.z AS z_before, a.z AS z_after, b.status AS status_before, a.status AS status_after
FROM (SELECT * FROM banded WHERE side = 'after') a LEFT JOIN (SELECT * FROM banded WHERE side = 'before') b ON a.date_sk = b.date_sk
