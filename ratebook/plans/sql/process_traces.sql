SELECT * FROM (
    SELECT agent_id, process_date, 'petitioned' AS stage FROM petitions
    UNION ALL SELECT agent_id, process_date, 'uploaded' FROM uploads
    UNION ALL SELECT agent_id, process_date, 'calculated' FROM facts
    UNION ALL SELECT agent_id, effective_date, 'published' FROM acts
)
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL
