SELECT 'event_ingestion' AS pipeline,
       coalesce(max(event_time) FILTER (WHERE reason IS NULL), TIMESTAMP '2025-10-15 12:00:00') AS last_watermark
FROM feed_r WHERE event_time IS NULL OR event_time > TIMESTAMP '2025-10-15 12:00:00'
