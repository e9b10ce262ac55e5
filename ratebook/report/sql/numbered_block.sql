-- uses: process_facts
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY slot, agent_name NULLS FIRST, year, agent_id, agent_alt_id NULLS FIRST,
            nature, nature_detail, det1, det2, det3, tariff_group,
            group_detail, tariff_type, subgroup, time_band, unit, consumer_unit,
            amount NULLS FIRST, registered_at NULLS FIRST
    ) - 1 AS row_index,
    * EXCLUDE (request_id)
FROM process_facts
