SELECT event_type, CAST(count(*) AS BIGINT) AS rows,
       coalesce(event_type IN ('INVITE_SENT', 'INVITE_ACCEPTED', 'MESSAGE_SENT', 'REPLY_RECEIVED', 'GHOSTED'), FALSE) AS canonical,
       CASE WHEN upper(trim(event_type)) IN ('INVITE_SENT', 'INVITE_ACCEPTED', 'MESSAGE_SENT', 'REPLY_RECEIVED', 'GHOSTED')
            THEN upper(trim(event_type)) END AS folded
FROM outreach_feed GROUP BY event_type
