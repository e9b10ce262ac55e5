SELECT req_year, agent_id, effective_date AS process_date, act_type, act_number, act_ref
FROM (SELECT DISTINCT req_year FROM requests)
JOIN acts ON req_year - year(effective_date) IN (0, 1)
WHERE agent_id IS NOT NULL
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY req_year, agent_id)
