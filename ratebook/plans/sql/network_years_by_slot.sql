-- The year from which each slot takes its network tariffs.
-- uses: named_slots
SELECT request_id, slot, req_year, agent, max(ref_year) AS used_year
FROM named_slots
LEFT JOIN network_tariffs ON tariff_agent_id = agent AND req_year::BIGINT - ref_year IN (0, 1)
GROUP BY ALL
