SELECT event_sk, event_id, date_sk, lead_sk, campaign_sk, agent_sk, event_type, event_timestamp FROM fact
