SELECT 'event_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_id) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(event_id) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(event_id) > 0 AND regexp_full_match(event_id, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_values,
       CAST(min(length(event_id)) AS INTEGER) AS min_length, CAST(max(length(event_id)) AS INTEGER) AS max_length
FROM outreach_feed
UNION ALL
SELECT 'event_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_timestamp) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(event_timestamp) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(event_timestamp) > 0 AND regexp_full_match(event_timestamp, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT event_timestamp) AS BIGINT) AS distinct_values,
       CAST(min(length(event_timestamp)) AS INTEGER) AS min_length, CAST(max(length(event_timestamp)) AS INTEGER) AS max_length
FROM outreach_feed
UNION ALL
SELECT 'lead_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(lead_id) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(lead_id) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(lead_id) > 0 AND regexp_full_match(lead_id, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS distinct_values,
       CAST(min(length(lead_id)) AS INTEGER) AS min_length, CAST(max(length(lead_id)) AS INTEGER) AS max_length
FROM outreach_feed
UNION ALL
SELECT 'campaign_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(campaign_id) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(campaign_id) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(campaign_id) > 0 AND regexp_full_match(campaign_id, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT campaign_id) AS BIGINT) AS distinct_values,
       CAST(min(length(campaign_id)) AS INTEGER) AS min_length, CAST(max(length(campaign_id)) AS INTEGER) AS max_length
FROM outreach_feed
UNION ALL
SELECT 'event_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_type) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(event_type) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(event_type) > 0 AND regexp_full_match(event_type, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT event_type) AS BIGINT) AS distinct_values,
       CAST(min(length(event_type)) AS INTEGER) AS min_length, CAST(max(length(event_type)) AS INTEGER) AS max_length
FROM outreach_feed
UNION ALL
SELECT 'agent_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(agent_id) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(agent_id) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(agent_id) > 0 AND regexp_full_match(agent_id, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT agent_id) AS BIGINT) AS distinct_values,
       CAST(min(length(agent_id)) AS INTEGER) AS min_length, CAST(max(length(agent_id)) AS INTEGER) AS max_length
FROM outreach_feed
UNION ALL
SELECT 'trailing_fields' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(trailing_fields) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE length(trailing_fields) = 0) AS BIGINT) AS empties,
       CAST(count(*) FILTER (WHERE length(trailing_fields) > 0 AND regexp_full_match(trailing_fields, '\s+')) AS BIGINT) AS blanks,
       CAST(count(DISTINCT trailing_fields) AS BIGINT) AS distinct_values,
       CAST(min(length(trailing_fields)) AS INTEGER) AS min_length, CAST(max(length(trailing_fields)) AS INTEGER) AS max_length
FROM outreach_feed
