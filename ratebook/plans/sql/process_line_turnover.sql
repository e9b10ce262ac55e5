-- uses: profiled_lines
WITH lines AS (FROM profiled_lines WHERE profile = 'general'),
steps AS (
    SELECT agent_id, process_date,
        lag(process_date) OVER (PARTITION BY agent_id ORDER BY process_date) AS previous_date
    FROM (SELECT DISTINCT agent_id, process_date FROM lines)
    QUALIFY previous_date IS NOT NULL
), newer AS (
    SELECT steps.*, codes, amount AS new_amount FROM steps JOIN lines USING (agent_id, process_date)
), older AS (
    SELECT s.*, codes, amount AS old_amount
    FROM steps s JOIN lines l ON l.agent_id = s.agent_id AND l.process_date = s.previous_date
)
SELECT agent_id, process_date, previous_date,
    count(*) FILTER (old_amount IS NULL) AS new_lines,
    count(*) FILTER (new_amount IS NULL) AS dropped_lines,
    count(*) FILTER (new_amount = old_amount) AS unchanged_lines,
    count(*) FILTER (new_amount <> old_amount) AS changed_lines
FROM newer FULL JOIN older USING (agent_id, process_date, previous_date, codes)
GROUP BY ALL
