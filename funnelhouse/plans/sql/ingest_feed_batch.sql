SELECT event_id, event_timestamp, lead_id, campaign_id, event_type, agent_id, run_id, ingested_at FROM stg
