-- uses: last_upload_times
WITH newest AS (
    SELECT agent_id, process_date, max(registered_at) AS facts_at
    FROM facts
    WHERE agent_id IS NOT NULL AND process_date IS NOT NULL AND registered_at IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT agent_id, process_date, registered_at AS upload_at, facts_at
    FROM last_upload_times FULL JOIN newest USING (agent_id, process_date)
)
SELECT *,
    CASE WHEN facts_at IS NULL THEN 'no_facts' WHEN upload_at IS NULL THEN 'no_upload'
        WHEN facts_at = upload_at THEN 'in_step' WHEN facts_at < upload_at THEN 'facts_behind'
        ELSE 'facts_ahead' END AS status,
    (
        SELECT count(*) FROM facts f
        WHERE f.agent_id = s.agent_id AND f.process_date = s.process_date
            AND f.registered_at = s.upload_at
    ) AS matching_facts
FROM sides s
