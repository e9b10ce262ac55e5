-- uses: named_slots
SELECT request_id, slot, req_year AS year, agent_id, letter, process_type
FROM named_slots JOIN petitions ON agent_id = agent AND year(process_date) = req_year
