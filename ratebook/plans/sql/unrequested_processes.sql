-- uses: facts_in_profile, named_slots, request_validation
WITH listed AS (
    SELECT agent, named_slots.req_year, named_slots.req_month, count_if(status = 'valid') AS valid
    FROM named_slots JOIN request_validation USING (request_id)
    GROUP BY ALL
)
SELECT agent_id, process_date, count(*) AS fact_rows, max(registered_at) AS updated_at,
    CASE WHEN agent IS NULL THEN 'not_requested' ELSE 'request_rejected' END AS reason
FROM facts_in_profile
LEFT JOIN listed
    ON agent_id = agent AND year(process_date) = req_year AND month(process_date) = req_month
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND coalesce(valid, 0) = 0
GROUP BY ALL
