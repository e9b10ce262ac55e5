-- uses: profiled_lines
SELECT agent_id, process_date,
    (row_number() OVER (process ORDER BY abs(total) DESC, det3))::INT AS position, det3, total,
    abs(total)::DOUBLE / nullif(sum(abs(total)) OVER process, 0) AS share
FROM (
    SELECT agent_id, process_date, det3, sum(amount) AS total
    FROM profiled_lines WHERE profile = 'financial' GROUP BY ALL
)
WINDOW process AS (PARTITION BY agent_id, process_date)
QUALIFY position <= 5
