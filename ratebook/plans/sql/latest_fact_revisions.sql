SELECT * FROM facts
WHERE COLUMNS(* EXCLUDE (agent_name, agent_alt_id, amount)) IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit
    ORDER BY registered_at DESC
) = 1
