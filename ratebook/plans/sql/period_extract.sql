-- uses: profiled_facts
SELECT agent_name, year(process_date)::INT AS year, agent_id, agent_alt_id,
    nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit,
    CASE consumer_unit WHEN 69 THEN 1000041 WHEN 396 THEN 1000042 WHEN 5216 THEN 1000040
        ELSE consumer_unit END AS consumer_unit,
    amount, registered_at
FROM profiled_facts
WHERE profile = 'general' AND year(process_date) = 2023 AND month(process_date) = 7
