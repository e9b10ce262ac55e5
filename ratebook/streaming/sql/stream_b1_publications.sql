-- uses: b1_facts_with_acts
SELECT DISTINCT agent_id, process_date, amount, resolution
FROM b1_facts_with_acts
WHERE act_type IS NULL OR lower(rtrim(act_type, ' ')) = 'ordinário'
