SELECT agent_id, process_date,
    count(*) FILTER (version < 100) AS eligible_uploads,
    count(*) FILTER (version IS NULL OR version >= 100) AS other_uploads,
    min(registered_at) FILTER (version < 100) AS first_at,
    max(registered_at) FILTER (version < 100) AS last_at,
    first(version ORDER BY registered_at DESC, version DESC) FILTER (version < 100) AS last_version,
    (process_date - last_at::DATE)::INT AS lead_days
FROM (SELECT DISTINCT * FROM uploads)
WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND registered_at IS NOT NULL
GROUP BY agent_id, process_date
