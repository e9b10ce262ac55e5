-- uses: named_slots, residential_applied_tariffs
SELECT request_id, slot, agent_id, ref_year, tariff_base, subgroup_name, tusd, te
FROM named_slots
JOIN residential_applied_tariffs ON agent_id = agent AND ref_year = req_year::BIGINT - 1
WHERE event_code = 0
