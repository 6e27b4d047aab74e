SELECT * FROM dim_agent
