SELECT agent_id, process_date, nature, nature_detail, det1, det2, det3, tariff_group,
    group_detail, tariff_type, subgroup, time_band, unit, consumer_unit, registered_at,
    count(*) AS row_count, count(DISTINCT [amount]) AS amount_count,
    min(amount) AS min_amount, max(amount) AS max_amount,
    if(count(DISTINCT [amount]) > 1, 'conflict', 'repeat') AS kind
FROM facts
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND registered_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
