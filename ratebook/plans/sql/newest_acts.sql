SELECT * FROM acts
WHERE agent_id IS NOT NULL
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY agent_id)
