-- uses: network_years_by_slot, reported_network_tariffs
SELECT request_id, slot, tariff_agent_id, time_band, subgroup, ref_year, agent_id, tariff
FROM network_years_by_slot
JOIN reported_network_tariffs ON tariff_agent_id = agent AND ref_year = used_year
