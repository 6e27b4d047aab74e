, sca_rows AS (
    SELECT c.*, b.base_from,
           row_number() OVER (PARTITION BY c.lead_id, c.target_segment, c.changed_at, c.source, c.recorded_at) AS copy_no
    FROM segment_changes c LEFT JOIN scd_base b ON c.lead_id = b.lead_id),
sca_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id, valid_from ORDER BY recorded_at DESC NULLS LAST, target_segment DESC, changed_at DESC NULLS LAST, source ASC NULLS LAST) = 1 AS win
    FROM (SELECT *, greatest(changed_at, base_from) AS valid_from FROM sca_rows
          WHERE copy_no = 1 AND target_segment IS NOT NULL AND changed_at IS NOT NULL AND base_from IS NOT NULL)),
sca_walk AS (
    SELECT lead_id, valid_from, prev IS NOT NULL AND prev = target_segment AS noop
    FROM (SELECT *, lag(target_segment) OVER (PARTITION BY lead_id ORDER BY valid_from) AS prev
          FROM (SELECT * FROM (
                    SELECT *, row_number() OVER (PARTITION BY lead_id, valid_from ORDER BY is_change DESC) AS rn
                    FROM (SELECT lead_id, base_from AS valid_from, 'Unknown' AS target_segment, 0 AS is_change FROM scd_base
                          UNION ALL SELECT lead_id, valid_from, target_segment, 1 FROM sca_ranked WHERE win))
                WHERE rn = 1))
    WHERE is_change = 1),
sca_all AS (
    SELECT r.source, CASE WHEN NOT r.win THEN 'superseded' WHEN w.noop THEN 'no_op' ELSE 'applied' END AS outcome
    FROM sca_ranked r LEFT JOIN sca_walk w ON r.lead_id = w.lead_id AND r.valid_from = w.valid_from
    UNION ALL
    SELECT source, CASE WHEN copy_no > 1 THEN 'repeat'
                        WHEN target_segment IS NULL OR changed_at IS NULL THEN 'incomplete'
                        ELSE 'unknown_lead' END
    FROM sca_rows
    WHERE NOT (copy_no = 1 AND target_segment IS NOT NULL AND changed_at IS NOT NULL AND base_from IS NOT NULL))
SELECT source, outcome, CAST(count(*) AS BIGINT) AS changes FROM sca_all GROUP BY source, outcome
