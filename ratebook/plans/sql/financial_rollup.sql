-- uses: profiled_lines
SELECT CASE grouping(year, month, agent_id)
        WHEN 0 THEN 'agent' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    year, month, agent_id, count(*) AS line_count,
    sum(greatest(amount, 0)) AS positive_total, sum(least(amount, 0)) AS negative_total,
    sum(amount) AS net_total
FROM (
    SELECT year(process_date)::INT AS year, month(process_date)::INT AS month, agent_id, amount
    FROM profiled_lines WHERE profile = 'financial'
)
GROUP BY ROLLUP (year, month, agent_id)
HAVING count(*) > 0
