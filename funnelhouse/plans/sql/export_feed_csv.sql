SELECT CAST(row_number() OVER (ORDER BY event_timestamp, event_id) AS BIGINT) AS seq, event_id,
       strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS event_timestamp, lead_id, campaign_id, event_type
FROM stg
