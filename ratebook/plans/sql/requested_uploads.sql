-- uses: named_slots
SELECT request_id, slot, uploads.*
FROM named_slots
JOIN uploads
    ON agent_id = agent AND year(process_date) = req_year AND month(process_date) = req_month
