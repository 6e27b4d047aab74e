SELECT date_sk, invites AS total_invites, messages AS total_messages, acceptance_rate, reply_rate, ghosting_rate FROM daily_r
