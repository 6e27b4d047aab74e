SELECT s.event_id, s.event_timestamp, s.landing_file, s.landed_at,
       CAST(epoch_us(s.landed_at) - epoch_us(s.event_timestamp) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM stg s WHERE s.event_id NOT IN (SELECT event_id FROM replay_stg)
