-- uses: named_slots, profiled_facts
SELECT request_id, slot, agent_name, year(process_date)::INT AS year, agent_id, agent_alt_id,
    nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit, amount, registered_at
FROM named_slots
JOIN profiled_facts
    ON agent_id = agent AND year(process_date) = req_year AND month(process_date) = req_month
WHERE profile = 'financial'
