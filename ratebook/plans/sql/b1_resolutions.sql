-- uses: b1_list_facts
SELECT DISTINCT
    request_id, agent_name, year(process_date)::INT AS year, agent_id, agent_alt_id, amount,
    resolution
FROM (SELECT DISTINCT request_id, req_year FROM requests) JOIN b1_list_facts USING (req_year)
