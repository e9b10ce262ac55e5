WITH versions AS (
    SELECT agent_id, process_date, registered_at AS uploaded_at, max(version) AS version
    FROM uploads WHERE version < 100 AND registered_at IS NOT NULL GROUP BY ALL
)
SELECT f.agent_id, f.process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit, amount, registered_at,
    version, uploaded_at
FROM facts f ASOF LEFT JOIN versions v
    ON f.agent_id = v.agent_id AND f.process_date = v.process_date AND registered_at >= uploaded_at
