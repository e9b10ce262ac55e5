-- The B1 value of every process.
-- uses: profiled_lines
SELECT agent_id, process_date, amount
FROM profiled_lines
WHERE profile = 'b1'
QUALIFY row_number() OVER (
    PARTITION BY agent_id, process_date ORDER BY registered_at DESC NULLS LAST, amount DESC
) = 1
