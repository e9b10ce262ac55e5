-- uses: network_years_by_slot, current_network_tariffs
SELECT request_id, slot, agent AS tariff_agent_id, used_year, coalesce(n, 0) AS kept_rows,
    CASE WHEN used_year IS NULL THEN 'no_rows' WHEN n IS NULL THEN 'filtered_out'
        WHEN used_year = req_year THEN 'current' ELSE 'fallback' END AS status
FROM network_years_by_slot
LEFT JOIN (SELECT request_id, slot, count(*) AS n FROM current_network_tariffs GROUP BY ALL)
    USING (request_id, slot)
