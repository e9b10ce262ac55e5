-- uses: b1_values
SELECT agent_id, month_start, process_date, amount
FROM (
    SELECT *, (date_trunc('year', process_date) + to_months(n::INT))::DATE AS month_start
    FROM b1_values, range(24) months(n)
)
WHERE process_date <= month_start
QUALIFY row_number() OVER (PARTITION BY agent_id, month_start ORDER BY process_date DESC) = 1
