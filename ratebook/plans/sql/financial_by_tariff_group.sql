-- uses: named_slots, profiled_lines
SELECT request_id, det3,
    sum(amount) FILTER (tariff_group = 1) AS group_1,
    sum(amount) FILTER (tariff_group = 2) AS group_2,
    sum(amount) FILTER (tariff_group = 3) AS group_3,
    sum(amount) FILTER (tariff_group = 4) AS group_4,
    sum(amount) FILTER (tariff_group = 99) AS group_99,
    sum(amount) AS total, count(DISTINCT agent_id) AS agent_count
FROM (SELECT DISTINCT * EXCLUDE (slot) FROM named_slots)
JOIN profiled_lines
    ON agent_id = agent AND year(process_date) = req_year AND month(process_date) = req_month
WHERE profile = 'financial'
GROUP BY ALL
