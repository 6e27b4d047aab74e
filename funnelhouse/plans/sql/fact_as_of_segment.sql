SELECT event_id, event_timestamp, lead_id, lead_version_sk, target_segment FROM event_versions
