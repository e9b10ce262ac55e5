-- uses: acts_for_requested_years, profiled_facts
WITH considered AS (
    SELECT req_year, agent_id
    FROM (SELECT DISTINCT req_year FROM requests),
        (SELECT agent_id FROM facts UNION SELECT agent_id FROM acts)
    WHERE req_year IS NOT NULL AND agent_id IS NOT NULL
)
SELECT req_year, agent_id, process_date AS act_date,
    CASE WHEN process_date IS NULL THEN 'no_act'
        WHEN NOT bool_or(act_type IS NULL OR lower(rtrim(act_type, ' ')) = 'ordinário')
            THEN 'not_ordinary'
        WHEN count(profile) = 0 THEN 'no_b1_fact'
        WHEN count(*) FILTER (agent_alt_id = 220 OR agent_alt_id < 200) = 0 THEN 'alt_id_excluded'
    END AS reason
FROM considered
LEFT JOIN acts_for_requested_years USING (req_year, agent_id)
LEFT JOIN (FROM profiled_facts WHERE profile = 'b1') USING (agent_id, process_date)
GROUP BY req_year, agent_id, process_date
HAVING reason IS NOT NULL
