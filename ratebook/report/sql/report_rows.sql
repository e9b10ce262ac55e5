-- Every row of every block, as text, with the value that control totals add up.
-- uses: process_facts, latest_uploads, financial_components, b1_resolutions
-- uses: prior_b1_tariffs, agent_petitions, current_network_tariffs
SELECT request_id, 'process_facts' AS block, amount AS value, t::VARCHAR AS content
FROM process_facts t
UNION ALL SELECT request_id, 'latest_uploads', NULL, t::VARCHAR FROM latest_uploads t
UNION ALL SELECT request_id, 'financial_components', amount, t::VARCHAR FROM financial_components t
UNION ALL SELECT request_id, 'b1_resolutions', amount, t::VARCHAR FROM b1_resolutions t
UNION ALL SELECT request_id, 'prior_b1_tariffs', tusd, t::VARCHAR FROM prior_b1_tariffs t
UNION ALL SELECT request_id, 'agent_petitions', NULL, t::VARCHAR FROM agent_petitions t
UNION ALL
SELECT request_id, 'current_network_tariffs', tariff, t::VARCHAR FROM current_network_tariffs t
