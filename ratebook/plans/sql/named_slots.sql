-- The request rows that name an agent.
SELECT * FROM (
    SELECT request_id, slot, req_year, req_month, TRY_CAST(trunc(agent_raw) AS BIGINT) AS agent
    FROM requests
)
WHERE agent IS NOT NULL
