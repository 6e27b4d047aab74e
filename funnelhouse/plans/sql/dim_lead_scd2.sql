SELECT lead_sk, lead_id, target_segment, valid_from, valid_to, is_current FROM scd
