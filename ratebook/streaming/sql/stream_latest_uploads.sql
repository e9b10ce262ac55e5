SELECT agent_id, process_date, registered_at, version, count(*) OVER process AS upload_count
FROM uploads
WHERE COLUMNS(*) IS NOT NULL AND version < 100
WINDOW process AS (PARTITION BY agent_id, process_date)
QUALIFY row_number() OVER (process ORDER BY registered_at DESC, version DESC) = 1
