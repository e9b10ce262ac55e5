-- The facts on each requested year's B1 list, with their resolutions.
-- uses: acts_for_requested_years, profiled_facts
SELECT req_year, f.*, concat('REH ', act_number, '/', right(act_ref, 4)) AS resolution
FROM acts_for_requested_years JOIN profiled_facts f USING (agent_id, process_date)
WHERE profile = 'b1' AND (agent_alt_id = 220 OR agent_alt_id < 200)
    AND (act_type IS NULL OR lower(rtrim(act_type, ' ')) = 'ordinário')
