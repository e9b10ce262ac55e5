-- uses: profiled_facts
SELECT DISTINCT agent_id, process_date, amount FROM profiled_facts WHERE profile = 'b1'
