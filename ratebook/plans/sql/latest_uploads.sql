-- uses: named_slots, final_uploads
SELECT request_id, slot, agent_id, version, registered_at
FROM named_slots JOIN final_uploads ON agent_id = agent AND year(process_date) = req_year
