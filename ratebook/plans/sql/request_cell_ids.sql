SELECT request_id, slot, TRY_CAST(trunc(agent_raw) AS BIGINT) AS agent_id FROM requests
