SELECT * FROM requests WHERE NOT isnan(agent_raw)
