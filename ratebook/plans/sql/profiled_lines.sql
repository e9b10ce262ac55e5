-- The current amount of every line, once for every profile that it passes.
-- uses: profiled_facts
SELECT *, [nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit] AS codes
FROM profiled_facts
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND amount IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY profile, agent_id, process_date, codes
    ORDER BY registered_at DESC NULLS LAST, amount DESC
) = 1
