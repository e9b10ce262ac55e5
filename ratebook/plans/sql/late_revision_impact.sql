-- uses: profiled_facts
WITH lines AS (
    SELECT * EXCLUDE (agent_name, agent_alt_id, amount, registered_at, late),
        bool_or(late) AS has_late_fact,
        first(amount ORDER BY registered_at DESC NULLS LAST, amount DESC) AS final,
        first(amount ORDER BY registered_at DESC NULLS LAST, amount DESC)
            FILTER (NOT late) AS timely
    FROM (SELECT *, (registered_at::DATE > process_date) IS TRUE AS late FROM profiled_facts)
    WHERE profile = 'financial'
        AND agent_id IS NOT NULL AND process_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id, process_date, count(*) FILTER (has_late_fact) AS late_lines,
    coalesce(sum(timely), 0) AS timely_total, sum(final) AS final_total,
    final_total - timely_total AS difference
FROM lines
GROUP BY agent_id, process_date
HAVING late_lines > 0
