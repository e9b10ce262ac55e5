-- uses: named_slots, process_facts, latest_uploads, financial_components
-- uses: prior_b1_tariffs, agent_petitions, current_network_tariffs
WITH given AS (
    SELECT request_id, slot, 1 AS block FROM process_facts
    UNION ALL SELECT request_id, slot, 2 FROM latest_uploads
    UNION ALL SELECT request_id, slot, 3 FROM financial_components
    UNION ALL SELECT request_id, slot, 4 FROM prior_b1_tariffs
    UNION ALL SELECT request_id, slot, 5 FROM agent_petitions
    UNION ALL SELECT request_id, slot, 6 FROM current_network_tariffs
)
SELECT request_id, slot, agent AS agent_id,
    count(*) FILTER (block = 1) AS fact_rows, count(*) FILTER (block = 2) AS upload_rows,
    count(*) FILTER (block = 3) AS financial_rows, count(*) FILTER (block = 4) AS prior_tariff_rows,
    count(*) FILTER (block = 5) AS petition_rows, count(*) FILTER (block = 6) AS network_rows,
    count(DISTINCT block) = 6 AS ready
FROM named_slots LEFT JOIN given USING (request_id, slot)
GROUP BY ALL
