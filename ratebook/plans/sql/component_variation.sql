-- uses: profiled_lines
WITH items AS (
    SELECT agent_id, process_date, nature, det1, unit, sum(amount) AS total
    FROM profiled_lines WHERE profile = 'general' GROUP BY ALL
), dated AS (
    SELECT *, (
        SELECT max(p.process_date) FROM items p
        WHERE p.agent_id = i.agent_id AND year(p.process_date) = year(i.process_date) - 1
    ) AS prior_date
    FROM items i
)
SELECT dated.*, prior_total,
    100 * (total - prior_total)::DOUBLE / nullif(abs(prior_total), 0) AS change_pct
FROM dated
LEFT JOIN (SELECT * RENAME (process_date AS prior_date, total AS prior_total) FROM items)
    USING (agent_id, prior_date, nature, det1, unit)
