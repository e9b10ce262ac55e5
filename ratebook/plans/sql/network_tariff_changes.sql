-- uses: reported_network_tariffs
WITH yearly AS (
    SELECT tariff_agent_id, agent_id, subgroup, time_band, ref_year, max(tariff) AS tariff
    FROM reported_network_tariffs WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), shifted AS (
    SELECT * EXCLUDE (ref_year, tariff), ref_year::BIGINT + 1 AS ref_year, tariff AS prior_tariff
    FROM yearly
)
SELECT yearly.*, prior_tariff,
    100 * (tariff - prior_tariff)::DOUBLE / nullif(prior_tariff, 0) AS change_pct
FROM yearly LEFT JOIN shifted USING (tariff_agent_id, agent_id, subgroup, time_band, ref_year)
