WITH registrations AS (
    SELECT * EXCLUDE (agent_name, agent_alt_id, amount), max(amount) AS amount
    FROM facts
    WHERE COLUMNS(['agent_id', 'process_date', 'amount', 'registered_at']) IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit, registered_at, amount,
    lag(registered_at) OVER line AS previous_at, lag(amount) OVER line AS previous_amount,
    (amount - previous_amount)::DECIMAL(38, 10) AS difference
FROM registrations
WINDOW line AS (
    PARTITION BY agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit
    ORDER BY registered_at
)
QUALIFY amount <> previous_amount
