-- uses: profiled_facts
WITH registrations AS (
    SELECT agent_id, process_date, registered_at, max(amount) AS amount,
        [nature, nature_detail, det1, det2, det3, tariff_group,
            group_detail, tariff_type, subgroup, time_band, unit, consumer_unit] AS codes
    FROM profiled_facts
    WHERE profile = 'financial'
        AND COLUMNS(['agent_id', 'process_date', 'amount', 'registered_at']) IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(amount) OVER (
        PARTITION BY agent_id, process_date, codes ORDER BY registered_at
    ) AS replaced
    FROM registrations
)
SELECT agent_id, process_date, registered_at,
    count(*) - count(replaced) AS new_lines, count(*) FILTER (amount <> replaced) AS changed_lines,
    sum(amount) - coalesce(sum(replaced), 0) AS movement,
    sum(movement) OVER (PARTITION BY agent_id, process_date ORDER BY registered_at) AS net_total
FROM steps
GROUP BY agent_id, process_date, registered_at
