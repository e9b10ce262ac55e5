-- uses: profiled_lines
SELECT agent_id, process_date, count(*) AS line_count, sum(amount) AS net_total,
    max(registered_at) AS updated_at
FROM profiled_lines
WHERE profile = 'financial'
GROUP BY ALL
