-- uses: facts_in_profile
WITH counts AS (
    SELECT * EXCLUDE (agent_name, process_date, agent_id, agent_alt_id, amount, registered_at),
        count(*) AS approx_rows
    FROM (FROM facts EXCEPT ALL FROM facts_in_profile)
    GROUP BY ALL
)
SELECT *, (sum(approx_rows) OVER ())::BIGINT AS excluded_rows
FROM counts
QUALIFY 100 * approx_rows >= excluded_rows
