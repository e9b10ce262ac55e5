-- uses: named_slots
SELECT request_id, slot, agent AS agent_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY slot) - 1)::INT AS list_index,
    row_number() OVER (PARTITION BY request_id, agent ORDER BY slot) > 1 AS is_repeat,
    EXISTS (SELECT 1 FROM facts f WHERE f.agent_id = agent) AS is_known
FROM named_slots
