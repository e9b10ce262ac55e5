-- uses: process_register
SELECT stray.agent_id, stray.process_date, stray.petition_rows, stray.act_rows,
    calculated.process_date AS suggested_date,
    (stray.process_date - calculated.process_date)::INT AS days_off
FROM process_register stray JOIN process_register calculated USING (agent_id)
WHERE stray.fact_rows = 0 AND stray.petition_rows + stray.act_rows > 0
    AND calculated.fact_rows > 0 AND abs(days_off) <= 14
QUALIFY row_number() OVER (
    PARTITION BY stray.agent_id, stray.process_date ORDER BY abs(days_off), suggested_date
) = 1
