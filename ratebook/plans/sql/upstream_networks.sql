WITH RECURSIVE steps AS (
    SELECT DISTINCT ref_year, tariff_agent_id, agent_id FROM network_tariffs
    WHERE ref_year IS NOT NULL AND tariff_agent_id <> agent_id
), paths(ref_year, tariff_agent_id, upstream_id, hops)
USING KEY (ref_year, tariff_agent_id, upstream_id) AS (
    SELECT *, 1 FROM steps
    UNION ALL
    SELECT DISTINCT p.ref_year, p.tariff_agent_id, s.agent_id, p.hops + 1
    FROM paths p JOIN steps s ON s.ref_year = p.ref_year AND s.tariff_agent_id = p.upstream_id
    WHERE s.agent_id <> p.tariff_agent_id AND NOT EXISTS (
        FROM recurring.paths known
        WHERE known.ref_year = p.ref_year AND known.tariff_agent_id = p.tariff_agent_id
            AND known.upstream_id = s.agent_id
    )
)
SELECT * FROM paths
