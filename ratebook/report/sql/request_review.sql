-- uses: request_validation, request_agents, process_register, fact_conflicts, amount_outliers
-- uses: upload_version_faults, process_line_turnover, late_revision_impact, upload_reconciliation
WITH listed AS (
    SELECT DISTINCT request_id, agent_id, req_year, req_month
    FROM request_agents JOIN request_validation USING (request_id)
    WHERE status = 'valid'
), processes AS (
    SELECT request_id, listed.agent_id, process_date, coalesce(stage, 'missing') AS stage
    FROM listed
    LEFT JOIN process_register ON listed.agent_id = process_register.agent_id
        AND year(process_date) = req_year AND month(process_date) = req_month
), counted AS (
    SELECT processes.*, coalesce(conflicts, 0) AS conflicts, coalesce(outliers, 0) AS outliers,
        coalesce(version_faults, 0) AS version_faults, coalesce(dropped_lines, 0) AS dropped_lines,
        coalesce(late_lines, 0) AS late_lines, status AS upload_status
    FROM processes
    LEFT JOIN (
        SELECT agent_id, process_date, count(*) AS conflicts
        FROM fact_conflicts WHERE kind = 'conflict' GROUP BY ALL
    ) USING (agent_id, process_date)
    LEFT JOIN (
        SELECT agent_id, process_date, count(*) AS outliers FROM amount_outliers GROUP BY ALL
    ) USING (agent_id, process_date)
    LEFT JOIN (
        SELECT agent_id, process_date, count(*) AS version_faults
        FROM upload_version_faults GROUP BY ALL
    ) USING (agent_id, process_date)
    LEFT JOIN process_line_turnover USING (agent_id, process_date)
    LEFT JOIN late_revision_impact USING (agent_id, process_date)
    LEFT JOIN upload_reconciliation USING (agent_id, process_date)
)
SELECT *, upload_status IS NOT DISTINCT FROM 'in_step'
    AND conflicts + outliers + version_faults + dropped_lines + late_lines = 0 AS clear
FROM counted
