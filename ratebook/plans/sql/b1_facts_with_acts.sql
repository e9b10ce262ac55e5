-- uses: profiled_facts, act_labels
SELECT f.agent_id, process_date, agent_alt_id, amount, act_type, resolution
FROM profiled_facts f JOIN act_labels a ON a.agent_id = f.agent_id AND effective_date = process_date
WHERE profile = 'b1'
