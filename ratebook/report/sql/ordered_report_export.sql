-- uses: process_facts, latest_uploads, financial_components, b1_resolutions
-- uses: prior_b1_tariffs, agent_petitions, current_network_tariffs
WITH records AS (
    SELECT request_id, 'b1_resolutions' AS block, NULL::INTEGER AS slot, agent_name FROM b1_resolutions
    UNION ALL SELECT request_id, 'process_facts', slot, NULL FROM process_facts
    UNION ALL SELECT request_id, 'latest_uploads', slot, NULL FROM latest_uploads
    UNION ALL SELECT request_id, 'financial_components', slot, NULL FROM financial_components
    UNION ALL SELECT request_id, 'prior_b1_tariffs', slot, NULL FROM prior_b1_tariffs
    UNION ALL SELECT request_id, 'agent_petitions', slot, NULL FROM agent_petitions
    UNION ALL SELECT request_id, 'current_network_tariffs', slot, NULL FROM current_network_tariffs
), placed AS (
    SELECT *, rank() OVER (PARTITION BY request_id, block ORDER BY slot, agent_name NULLS FIRST) - 1
        AS first_row
    FROM records
)
SELECT request_id, block, first_row, slot, agent_name, count(*) AS row_count FROM placed GROUP BY ALL
