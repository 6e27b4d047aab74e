SELECT * FROM dim_lead
