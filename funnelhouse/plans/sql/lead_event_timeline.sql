SELECT lead_id, CAST(count(*) AS INTEGER) AS n_events, min(event_timestamp) AS first_at,
       arg_max(event_timestamp, (event_timestamp, event_id)) AS last_at,
       list({'event_timestamp': event_timestamp, 'event_type': event_type, 'campaign_id': campaign_id, 'event_id': event_id}
            ORDER BY event_timestamp, event_id) AS events
FROM stg GROUP BY lead_id
