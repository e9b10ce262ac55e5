SELECT agent_id, process_date, max(registered_at) AS registered_at
FROM uploads
WHERE COLUMNS(*) IS NOT NULL AND version < 100
GROUP BY ALL
