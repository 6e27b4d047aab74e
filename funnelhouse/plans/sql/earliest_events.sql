SELECT CAST(row_number() OVER (ORDER BY event_timestamp, event_id) AS INTEGER) AS rank,
       event_id, event_timestamp, lead_id, campaign_id, event_type
FROM stg ORDER BY event_timestamp, event_id LIMIT 100
