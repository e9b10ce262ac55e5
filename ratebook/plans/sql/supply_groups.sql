WITH RECURSIVE links(a, b) AS (
    SELECT * FROM (
        SELECT tariff_agent_id, agent_id FROM network_tariffs
        UNION SELECT agent_id, tariff_agent_id FROM network_tariffs
    )
    WHERE COLUMNS(*) IS NOT NULL
), reached(agent_id, origin) AS (
    SELECT a, a FROM links
    UNION SELECT b, origin FROM reached JOIN links ON a = agent_id WHERE origin < b
)
SELECT agent_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY agent_id
