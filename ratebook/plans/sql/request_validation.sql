WITH summary AS (
    SELECT request_id, min(req_year) AS y, min(req_month) AS m, count(*) AS slot_count,
        CASE WHEN count(req_year) < count(*) OR count(req_month) < count(*) THEN 'missing_period'
            WHEN count(DISTINCT (req_year, req_month)) > 1 THEN 'mixed_period'
            WHEN min(req_month) NOT BETWEEN 1 AND 12 THEN 'bad_month'
            ELSE 'valid' END AS status,
        count(TRY_CAST(trunc(agent_raw) AS BIGINT)) AS listed_agents,
        count(DISTINCT TRY_CAST(trunc(agent_raw) AS BIGINT)) AS distinct_agents
    FROM requests
    GROUP BY request_id
)
SELECT request_id, status, if(status = 'valid', y, NULL) AS req_year,
    if(status = 'valid', m, NULL) AS req_month, slot_count, listed_agents, distinct_agents
FROM summary
