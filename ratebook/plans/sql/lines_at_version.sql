SELECT agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit, amount, registered_at
FROM facts f
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND amount IS NOT NULL
    AND NOT EXISTS (
        FROM uploads u
        WHERE u.agent_id = f.agent_id AND u.process_date = f.process_date
            AND u.version BETWEEN 3 AND 99 AND u.registered_at <= f.registered_at
    )
QUALIFY row_number() OVER (
    PARTITION BY agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
        group_detail, tariff_type, subgroup, time_band, unit, consumer_unit
    ORDER BY registered_at DESC NULLS LAST, amount DESC
) = 1
