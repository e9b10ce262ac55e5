SELECT table_name, year::INT AS year, count(*) AS row_count,
    count(DISTINCT agent_id) AS agent_count, sum(value) AS value_sum
FROM (
    SELECT 'facts' AS table_name, year(process_date) AS year, agent_id, amount AS value FROM facts
    UNION ALL SELECT 'uploads', year(process_date), agent_id, NULL FROM uploads
    UNION ALL SELECT 'acts', year(effective_date), agent_id, NULL FROM acts
    UNION ALL SELECT 'applied_tariffs', ref_year, agent_id, tusd FROM applied_tariffs
    UNION ALL SELECT 'petitions', year(process_date), agent_id, NULL FROM petitions
    UNION ALL SELECT 'network_tariffs', ref_year, agent_id, tariff FROM network_tariffs
)
GROUP BY ALL
