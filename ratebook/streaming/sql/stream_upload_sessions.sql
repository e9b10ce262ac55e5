WITH marked AS (
    SELECT *, registered_at - lag(registered_at) OVER (
        PARTITION BY agent_id, process_date ORDER BY registered_at
    ) > INTERVAL 60 MINUTE AS starts
    FROM uploads
    WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND registered_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY agent_id, process_date ORDER BY registered_at
    ) AS burst
    FROM marked
)
SELECT agent_id, process_date, min(registered_at) AS first_at, max(registered_at) AS last_at,
    count(*) AS upload_count, max(version) FILTER (version < 100) AS top_version
FROM numbered
GROUP BY agent_id, process_date, burst
