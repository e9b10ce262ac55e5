-- uses: current_lines
WITH sized AS (
    SELECT * EXCLUDE (registered_at), list_sort(list(abs(amount)) OVER series) AS sizes
    FROM current_lines
    WHERE amount <> 0
    WINDOW series AS (
        PARTITION BY agent_id, nature, nature_detail, det1, det2, det3, tariff_group,
            group_detail, tariff_type, subgroup, time_band, unit, consumer_unit
    )
)
SELECT * EXCLUDE (sizes), sizes[(len(sizes) + 1) // 2] AS typical_amount,
    CASE WHEN abs(amount) >= 20 * typical_amount THEN 'high'
        WHEN 20 * abs(amount) <= typical_amount THEN 'low' END AS direction
FROM sized
WHERE len(sizes) >= 4 AND direction IS NOT NULL
