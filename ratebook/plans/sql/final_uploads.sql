SELECT * FROM uploads
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL
QUALIFY registered_at
    = max(registered_at) FILTER (version < 100) OVER (PARTITION BY agent_id, process_date)
