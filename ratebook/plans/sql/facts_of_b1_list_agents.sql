SELECT * FROM facts WHERE agent_alt_id < 200 OR agent_alt_id = 220
