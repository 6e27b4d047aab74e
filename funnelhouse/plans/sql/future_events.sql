SELECT event_id, event_timestamp, event_type,
       CAST(epoch_us(event_timestamp) - epoch_us(TIMESTAMP '2025-12-01 00:00:00') AS DOUBLE) / 3600000000.0 AS hours_ahead
FROM fact WHERE event_timestamp > TIMESTAMP '2025-12-01 00:00:00'
