SELECT date_sk, invites, accepts, messages, replies, ghosted, CAST(all_rows - invites - accepts - messages - replies - ghosted AS BIGINT) AS other_events FROM daily
